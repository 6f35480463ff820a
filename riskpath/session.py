"""Spark session settings used by the command line, tests and benchmarks.

A cluster deployment brings its own session; the library only needs ``spark.checkpoint.dir`` to
point at shared storage (see ``riskpath.sources.workspace``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day arithmetic, adaptive execution for skewed shuffles,
# dynamic partition overwrite so reruns replace whole partitions instead of appending.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "riskpath",
) -> SparkSession:
    """A local-mode session with the library's settings.

    ``checkpoint_dir`` is only for local runs; on a cluster, set ``spark.checkpoint.dir`` to
    shared storage in the cluster configuration instead.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
