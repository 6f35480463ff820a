"""Where jobs write their stage tables, models and streaming checkpoints.

Stages of tables that a caller passes in belong to that call alone. Everything lives under the session's ``spark.checkpoint.dir``, which on a cluster names shared
storage, so a lost executor or a restarted job finds the same files. Each input folder gets its
own namespace, keyed by its path and the size and modification time of its files, so stored
models never outlive the data they were fitted on.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

STAGE_CODE = ("functions", "operators", "plans", "sources")

_fallback_lock = threading.Lock()
_fallback_root: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local run may name none: a private folder is then created and registered as the
    session's checkpoint directory. On a cluster its executors could not share it.
    """
    global _fallback_root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return os.path.dirname(current.get().rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    with _fallback_lock:
        if _fallback_root is None:
            _fallback_root = tempfile.mkdtemp(prefix="riskpath-")
            spark.sparkContext.setCheckpointDir(_fallback_root)
        return _fallback_root


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A short, stable tag for an input folder: its path plus the path, length and modification time
    of every file in it or in folders below."""
    fs, hpath = _hadoop_fs(spark, tables_dir)
    digest = hashlib.sha1(fs.makeQualified(hpath).toString().encode())
    if fs.exists(hpath):
        files, entries = fs.listFiles(hpath, True), []
        while files.hasNext():
            file = files.next()
            entries.append((file.getPath().toString(), int(file.getLen()), int(file.getModificationTime())))
        for entry in sorted(entries):
            digest.update(repr(entry).encode())
    return digest.hexdigest()[:16]


@lru_cache(maxsize=1)
def code_version() -> str:
    """A short hash of the source of the jobs that store stages, so that these never outlive the code
    that made them."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(x for part in STAGE_CODE for x in os.walk(os.path.join(root, part))):
        for name in sorted(files):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


class Workspace:
    """Folders for one job over one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, root: str | None = None,
                 own_input: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        base = root or checkpoint_root(spark)
        self.data_root = f"{base.rstrip('/')}/riskpath/{input_fingerprint(spark, tables_dir)}"
        if own_input:  # tables other than the folder's: nothing is shared with other jobs
            self.data_root += f"-{uuid.uuid4().hex}"
        self.root = f"{self.data_root}/{job}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def shared(self, *parts: str) -> str:
        """A folder shared by all jobs over the same input (the model store)."""
        return "/".join([self.data_root, *parts])

    def stage_path(self, name: str) -> str:
        return f"{self.data_root}/stages/{code_version()}/{name}"

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """A pipeline stage shared by every job over the same input and code version.

        Computed and written once: the first job writes it to a private folder and renames it
        into place, so readers only ever see a complete stage; later jobs read it. A write that
        was stopped leaves only its private folder, and the next job writes the stage again.
        """
        final = self.stage_path(name)
        if not committed(self.spark, final):
            tmp = f"{final}.tmp-{uuid.uuid4().hex}"
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(tmp)
            fs, final_path = _hadoop_fs(self.spark, final)
            _, tmp_path = _hadoop_fs(self.spark, tmp)
            fs.mkdirs(final_path.getParent())
            if fs.exists(final_path) or not fs.rename(tmp_path, final_path):
                fs.delete(tmp_path, True)
        return self._read(df, final)

    def stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """The published stage ``name``; ``compute`` only runs if there is none yet."""
        final = self.stage_path(name)
        return self.spark.read.parquet(final) if committed(self.spark, final) else self.publish(compute(), name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              replace_partitions_only: bool = False) -> DataFrame:
        """Write a stage table and return it read back, cutting the lineage.

        The whole table is replaced, unless ``replace_partitions_only``: then only the
        partitions present in ``df`` are replaced (a rerun rewrites whole partitions, never
        appends to them).
        """
        path = self.path(name)
        mode = "dynamic" if replace_partitions_only else "static"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self._read(df, path)

    def _read(self, df: DataFrame, path: str) -> DataFrame:
        """What was written of ``df``; the declared schema also reads a table without rows."""
        return self.spark.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])
