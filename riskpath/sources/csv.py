"""Extracts as header CSV files, read and written without loss.

Fields are separated by commas and quoted where needed, inner quotes are doubled, a null is an empty
field and empty text a quoted one. All other text is kept as it is: ``NA``, outer spaces, backslashes and
line breaks too. Types are declared. A cell that holds no value of its type becomes null, and
``cell_report`` and ``bad_records`` tell which ones did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIALECT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WRITTEN = DIALECT | {"emptyValue": '""'}
READ = DIALECT | {"nullValue": "\0null"}  # what the parser puts in for an empty field, to tell it from empty text
RECORD = "_record"  # text of a record whose number of fields isn't that of the schema
QUOTED = r'"(?:[^"]|"")*"'


def write_csv(df: DataFrame, path: str, partition_by: list[str] = ()) -> None:
    """Write ``df`` to the folder ``path``, replacing the table that it holds."""
    stamps = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = df.select(*[_named(c).cast("string").alias(c) if c in stamps else _named(c) for c in df.columns])
    out.write.mode("overwrite").options(**WRITTEN).partitionBy(*partition_by).csv(path)


def csv_line(fields: list[Column]) -> Column:
    """One record of ``fields`` in the dialect of the files."""
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in WRITTEN.items()}
    return F.to_csv(F.struct(*fields), options)


def _named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _has_inner_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field holds a line break: its record's lines then have odd numbers of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(F.contains("value", F.lit('"')) & (quotes % 2 == 1)).isEmpty()


def _cells(spark: SparkSession, path: str, schema: T.StructType,
           partitions: list[str] = ()) -> tuple[DataFrame, list[str]]:
    """All cells as text, with RECORD, and the columns in the order of the header.

    Files are split among tasks unless a field holds a line break. A column without a name, such as an
    index, is left out.
    """
    read = spark.read.options(**READ).option("multiLine", _has_inner_breaks(spark, path)).option(
        "columnPruning", False).option("columnNameOfCorruptRecord", RECORD)
    header = [c for c in read.csv(path).columns if c not in partitions]
    lacking = {c.lower() for c in schema.fieldNames()} - {c.lower() for c in header}
    if lacking:
        raise ValueError(f"{path} has no column {', '.join(sorted(lacking))}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, RECORD]])
    return read.schema(text).csv(path), [c.lower() for c in header]


def _typed(field: T.StructField) -> Column:
    """The cell as a value of its type, else null. A number may have outer spaces, but no suffix."""
    text = _named(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), value)
    return value


def read_csv(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] = ()) -> DataFrame:
    """The table in ``path`` (a file or a folder of files), with ``partitions``, the columns that its
    folders are named by, before those of ``schema``. Columns are found by their names in the header."""
    cells, _ = _cells(spark, path, schema, partitions)
    return cells.select(*partitions, *[_typed(f).alias(f.name) for f in schema.fields])


def read_written(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] = ()) -> DataFrame:
    """The table that ``write_csv`` wrote to ``path``, with ``partitions`` before the columns of ``schema``.

    Its cells are known to be of their types and in the order of ``schema``, so the parser makes the values itself.
    """
    read = spark.read.options(**READ).option("multiLine", _has_inner_breaks(spark, path))
    return read.schema(schema).csv(path).select(*partitions, *map(_named, schema.fieldNames()))


def _fields() -> Column:
    """How many fields a record of the wrong length has; null for the others."""
    return F.length(F.regexp_replace(F.regexp_replace(RECORD, QUOTED, ""), "[^,]", "")) + 1


def _missing(field: T.StructField, header: list[str]) -> Column:
    return F.coalesce(F.col("_fields") <= header.index(field.name.lower()), F.lit(False))


def _wrong(field: T.StructField) -> Column:
    return _named(field.name).isNotNull() & _typed(field).isNull()


def cell_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What became of each column's cells: column_name, filled, nulls, wrong_type and missing.

    ``missing`` counts records that end before the column. The four add up to the table's records.
    """
    (cells, header), counts = _cells(spark, path, schema), []
    for field in schema.fields:
        missing = _missing(field, header)
        kinds = {"filled": _typed(field).isNotNull(), "nulls": _named(field.name).isNull() & ~missing,
                 "wrong_type": _wrong(field), "missing": missing}
        counts.append(F.struct(F.lit(field.name).alias("column_name"),
                               *[F.count_if(x).alias(k) for k, x in kinds.items()]))
    counted = cells.withColumn("_fields", _fields()).agg(F.array(*counts).alias("c"))
    return counted.select(F.explode("c").alias("c")).select("c.*")


def bad_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records with a cell that is missing or of a wrong type: column_name (one row for each such cell)
    and record, its text in the dialect of the files."""
    cells, header = _cells(spark, path, schema)
    bad = F.array_compact(F.array(*[F.when(_wrong(f) | _missing(f, header), F.lit(f.name)) for f in schema.fields]))
    whole = csv_line([_named(c) for c in cells.columns[:len(header)]])
    return cells.withColumn("_fields", _fields()).select(
        F.explode(bad).alias("column_name"), F.coalesce(RECORD, whole).alias("record"))
