"""Fitting and applying the feature transforms: one-hot vocabulary, min-max bounds, imputation,
horizon cuts and ordinal codes.

Fitting is one aggregation per transform (all columns at once); only the fitted statistics (a
vocabulary of category values, forty bounds) reach the driver, and they are applied back as
literal column expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.calendar import FEATURE_MONTHS
from riskpath.operators.clicks import MONTH_COLUMNS
from riskpath.operators.submissions import SLOT_COLUMNS
from riskpath.sources.tables import ENROLMENT

CATEGORICAL_COLUMNS = [
    "gender", "region", "highest_education", "imd_band", "age_band", "disability", "final_result",
]
NUMERIC_FEATURES = [
    "average_score", "sum_clicks", "module_presentation_length", "studied_credits",
    "num_of_prev_attempts", "course_difficulty", *SLOT_COLUMNS, *MONTH_COLUMNS,
]
# Name given to a missing category; it always sorts last within its column.
MISSING_CATEGORY = "nan"
INDICATOR_SEPARATOR = "__"


def _category(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(MISSING_CATEGORY))


def category_counts(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows holding each category of each column (NULL written ``nan``)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _category(c).alias("category")) for c in columns
    ]))
    return (
        df.select(pairs.alias("p"))
        .select("p.*")
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("rows_with"))
    )


def fit_vocabulary(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """The one-hot vocabulary: category, 0-based position (code-point order, ``nan`` last) and
    indicator name ``column__category`` per column."""
    counts = category_counts(df, columns)
    order = Window.partitionBy("column_name").orderBy(
        (F.col("category") == MISSING_CATEGORY).asc(), F.col("category").asc()
    )
    return counts.select(
        "column_name",
        "category",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit(INDICATOR_SEPARATOR), F.col("category")).alias("indicator"),
        "rows_with",
    )


def collect_vocabulary(vocabulary: DataFrame) -> dict[str, list[str]]:
    """Column name to its categories in position order (a small, bounded driver-side table)."""
    rows = vocabulary.select("column_name", "category", "position").collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append((r["position"], r["category"]))
    return {c: [cat for _, cat in sorted(v)] for c, v in out.items()}


def indicator_name(column: str, category: str) -> str:
    return f"{column}{INDICATOR_SEPARATOR}{category}"


def indicator_keys(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> list[str]:
    return [indicator_name(c, cat) for c in columns for cat in vocab.get(c, [])]


def indicator_exprs(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> list[tuple[str, Column]]:
    """(indicator name, 0.0/1.0 expression) per category, families in position order."""
    return [
        (indicator_name(c, cat), (_category(c) == F.lit(cat)).cast("double"))
        for c in columns
        for cat in vocab.get(c, [])
    ]


def flat_indicator_names(vocab: dict[str, list[str]],
                         columns: list[str] = CATEGORICAL_COLUMNS) -> list[tuple[str, str, str]]:
    """(column, category, flat column name) per indicator, families in vocabulary order.

    The flat name is the indicator name. Categories that differ only in case are separate, but
    Spark resolves column names case-insensitively, so such a later name gets ``~position``.
    """
    seen: set[str] = set()
    out = []
    for c in columns:
        for i, cat in enumerate(vocab.get(c, [])):
            name = indicator_name(c, cat)
            if name.lower() in seen:
                name = f"{name}~{i}"
            seen.add(name.lower())
            out.append((c, cat, name))
    return out


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def flat_indicator_exprs(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> list[Column]:
    return [
        (_category(c) == F.lit(cat)).cast("double").alias(flat)
        for c, cat, flat in flat_indicator_names(vocab, columns)
    ]


def values_from_flat(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> Column:
    """A flat table's indicator columns as one array."""
    return F.array(*[_quoted(flat) for _, _, flat in flat_indicator_names(vocab, columns)]).cast("array<double>")


def flat_from_values(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> list[Column]:
    """One column per indicator of the array ``indicators``.

    The lambda changes no value. It makes Spark split the code for a row into short methods; in one,
    so many columns are too long for the JVM to compile.
    """
    values = F.transform("indicators", lambda value: value)
    return [F.get(values, F.lit(i)).alias(flat)
            for i, (_, _, flat) in enumerate(flat_indicator_names(vocab, columns))]


def map_from_values(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> Column:
    """Rebuild the indicator map from the array ``indicators``."""
    names = [F.lit(indicator_name(c, cat)) for c, cat, _ in flat_indicator_names(vocab, columns)]
    return F.map_from_arrays(F.array(*names).cast("array<string>"), F.col("indicators"))


def map_from_flat(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> Column:
    """Rebuild the indicator map from a flat table's indicator columns."""
    kv: list[Column] = []
    for c, cat, flat in flat_indicator_names(vocab, columns):
        kv.extend([F.lit(indicator_name(c, cat)), _quoted(flat)])
    return F.create_map(*kv)


def indicator_map(vocab: dict[str, list[str]], columns: list[str] = CATEGORICAL_COLUMNS) -> Column:
    """All indicators of a row as ``map<string,double>``: every key present, one 1.0 per column."""
    kv: list[Column] = []
    for name, expr in indicator_exprs(vocab, columns):
        kv.extend([F.lit(name), expr])
    return F.create_map(*kv)


def fit_min_max(df: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Non-null count, minimum and maximum of each column, from one aggregation."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"n_{c}"),
            F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
            F.max(F.col(c).cast("double")).alias(f"hi_{c}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("non_null"),
                 F.col(f"lo_{c}").alias("min"), F.col(f"hi_{c}").alias("max"))
        for c in columns
    ]))
    return wide.select(rows.alias("b")).select("b.*")


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    return {r["column_name"]: (r["min"], r["max"]) for r in bounds.collect()}


def min_max_scaled(c: str, lo: float | None, hi: float | None) -> Column:
    """``(x - min) / (max - min)``; NULL stays NULL; a constant column gives 0."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return x
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def scale_features(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    return df.select(*[
        min_max_scaled(c, *bounds[c]).alias(c) if c in bounds else _quoted(c) for c in df.columns
    ])


def impute_mean_then_zero(df: DataFrame, mean_column: str = "average_score",
                          columns: list[str] = NUMERIC_FEATURES, mean: float | None = None) -> DataFrame:
    """Fill ``mean_column`` with ``mean``, by default its table-wide mean, then every other NULL
    feature with 0."""
    if mean is None:
        mean = df.agg(F.avg(mean_column)).first()[0]
    def fill(c: str) -> float:
        return mean if c == mean_column and mean is not None else 0.0
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(fill(c))).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


HORIZON_STATIC = ["module_presentation_length", "studied_credits", "num_of_prev_attempts", "course_difficulty"]
HORIZON_COLUMNS = [*ENROLMENT, *HORIZON_STATIC, *SLOT_COLUMNS, *MONTH_COLUMNS]


def cut_horizons(df: DataFrame, variant: str, horizons: int = FEATURE_MONTHS,
                 keep: list[str] = ()) -> DataFrame:
    """The "first k months" views of a feature table, k = 1..``horizons``, in long form.

    Further columns of ``df`` that ``keep`` names come along unchanged.

    Slots and months above k are NULL; ``sum_clicks`` and ``average_score`` are dropped. The
    horizon comes from ``explode(sequence(...))`` on each row, so no join is involved.
    """
    h = F.col("horizon")
    def until(i: int, c: str) -> Column:
        return F.when(F.lit(i) <= h, F.col(c).cast("double")).alias(c)
    return df.select(
        F.lit(variant).alias("variant"),
        F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"),
        *ENROLMENT, *HORIZON_STATIC, *SLOT_COLUMNS, *MONTH_COLUMNS, "indicators", *keep,
    ).select(
        "variant",
        F.col("horizon").cast("int").alias("horizon"),
        *ENROLMENT,
        *[F.col(c).cast("double").alias(c) for c in HORIZON_STATIC],
        *[until(i, c) for i, c in enumerate(SLOT_COLUMNS, start=1)],
        *[until(i, c) for i, c in enumerate(MONTH_COLUMNS, start=1)],
        "indicators",
        *keep,
    )


def row_mean(columns: list[str]) -> Column:
    """Mean of the non-null values among ``columns`` (NULL if all are NULL)."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in columns), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return F.when(present > 0, total / present)


def ordinal_from_indicators(indicators: Column, keys: list[str]) -> Column:
    """0-based position of the family member set to 1.0 (first one wins; 0 if none)."""
    arr = F.array(*[F.coalesce(indicators.getItem(k), F.lit(0.0)) for k in keys])
    return F.greatest(F.array_position(arr, F.array_max(arr)) - 1, F.lit(0)).cast("int")


# Outcome classes: Fail and Withdrawn are label 0 (at risk), Pass and Distinction label 1.
FAIL_RESULTS = ("Fail", "Withdrawn")
PASS_RESULTS = ("Pass", "Distinction")


def binary_label(final_result: Column) -> Column:
    return F.when(final_result.isin(*FAIL_RESULTS), 0).when(final_result.isin(*PASS_RESULTS), 1).cast("int")


def label_from_indicators(indicators: Column) -> Column:
    def on(result: str) -> Column:
        return F.coalesce(indicators.getItem(indicator_name("final_result", result)), F.lit(0.0)) == 1.0
    fail = on(FAIL_RESULTS[0]) | on(FAIL_RESULTS[1])
    passed = on(PASS_RESULTS[0]) | on(PASS_RESULTS[1])
    return F.when(fail, 0).when(passed, 1).cast("int")


ORDINAL_COLUMNS = ["gender", "highest_education", "imd_band", "age_band", "disability"]


def training_features(horizon_rows: DataFrame, vocab: dict[str, list[str]], keep: list[str] = ()) -> DataFrame:
    """Turn raw horizon rows into training rows (without the split).

    ``average_score`` and ``vle_click_average`` are row means over the horizon's slots and
    months; a missing slot within the horizon takes the row's ``average_score``; five
    demographics become ordinal codes; region stays as indicators; the label is pass/fail. Further
    columns that ``keep`` names come along unchanged.
    """
    avg = row_mean(SLOT_COLUMNS)
    with_means = horizon_rows.withColumn("average_score", avg).withColumn(
        "vle_click_average", row_mean(MONTH_COLUMNS)
    )
    h = F.col("horizon")
    region_prefix = "region" + INDICATOR_SEPARATOR
    ind = F.col("indicators")
    return with_means.select(
        "horizon", *ENROLMENT, "average_score", "vle_click_average",
        *[
            F.when(F.lit(i) <= h, F.coalesce(F.col(c), F.col("average_score"))).alias(c)
            for i, c in enumerate(SLOT_COLUMNS, start=1)
        ],
        *MONTH_COLUMNS,
        *HORIZON_STATIC,
        *[
            ordinal_from_indicators(ind, [indicator_name(c, v) for v in vocab.get(c, [])]).alias(c)
            for c in ORDINAL_COLUMNS
        ],
        F.map_filter(ind, lambda k, v: k.startswith(region_prefix)).alias("region_indicators"),
        label_from_indicators(ind).alias("label"),
        *keep,
    )


# Reference SQL (DuckDB) over the scored rows of the feature table (``EXTENDED_CTES``).
CATEGORY_VOCABULARY_SQL_TAIL = """,
scored AS (SELECT * FROM extended WHERE average_score IS NOT NULL),
cats AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, COALESCE({c}, 'nan') AS category FROM scored" for c in CATEGORICAL_COLUMNS
) + """),
counted AS (SELECT column_name, category, COUNT(*) AS rows_with FROM cats GROUP BY ALL)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name
            ORDER BY category = 'nan', category) - 1 AS INTEGER) AS position,
       column_name || '__' || category AS indicator, rows_with
FROM counted
"""

MIN_MAX_BOUNDS_SQL_TAIL = """,
scored AS (SELECT * FROM extended WHERE average_score IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM scored" for c in NUMERIC_FEATURES
)
