"""The feature pipeline: raw extracts to training tables, one written stage at a time.

Stages, each published once per input fingerprint and code version and read back by every job
that needs it (which cuts the lineage, so a lost executor recomputes from the last written stage,
and a table used by many jobs is computed once):

1. ``prepared``: one nested record per enrolment (also exported as CSV with JSON lists).
2. ``base_features`` then ``extended``: per-enrolment features, then the course average.
3. ``encoded``: scored enrolments with one flat 0/1 column per category indicator.
4. ``scaled``: the twenty numeric features min-max scaled, with their bounds kept beside.
5. ``horizons``: raw and scaled "first k months" views, partitioned by variant and horizon.
6. ``training``: per-horizon training rows with a stratified hold-out, partitioned by horizon.

Shuffles: the click log and the submissions are each aggregated to the enrolment grain once
(partial aggregation first), every later join is on the enrolment key between tables of one row
per enrolment, and the course-level tables are broadcast behind a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.functions.calendar import FEATURE_MONTHS
from riskpath.operators import clicks as click_ops
from riskpath.operators import encoding as enc
from riskpath.operators import enrolments as enr
from riskpath.operators import submissions as sub_ops
from riskpath.operators.sampling import DEFAULT_SEED, DEFAULT_TEST_PERCENT, split_cutoffs, with_split
from riskpath.sources.tables import ENROLMENT, RawTables, load_tables
from riskpath.sources.workspace import Workspace

ENCODED_NUMERIC = enc.NUMERIC_FEATURES


class FeaturePipeline:
    """Lazily computed, written stages of the feature pipeline for one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str,
                 tables: RawTables | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = tables or load_tables(spark, tables_dir)
        self.ws = Workspace(spark, tables_dir, job, own_input=tables is not None)

    # Flat inputs -----------------------------------------------------------------------------

    @cached_property
    def clicks(self) -> DataFrame:
        return click_ops.known_site_clicks(self.tables.student_vle, self.tables.vle)

    @cached_property
    def submissions(self) -> DataFrame:
        return sub_ops.submissions(self.tables.student_assessment, self.tables.assessments)

    @cached_property
    def registered(self) -> DataFrame:
        t = self.tables
        return enr.registered_enrolments(t.student_info, t.student_registration, t.courses)

    # Stages ----------------------------------------------------------------------------------

    @cached_property
    def prepared(self) -> DataFrame:
        records = enr.prepare_enrolment_records(self.registered, self.clicks, self.submissions)
        return self.ws.publish(records, "prepared")

    def export_prepared_csv(self) -> str:
        """Export the nested records as header CSV, the two lists as JSON text, quotes doubled."""
        table = self.prepared
        export = table.select(
            *[F.to_json(c).alias(c) if c in ("vles", "assessments") else F.col(c) for c in table.columns]
        )
        path = self.ws.path("prepared_csv")
        export.write.mode("overwrite").option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        return path

    @cached_property
    def base_features(self) -> DataFrame:
        base = enr.enrolment_base_features(self.registered, self.clicks, self.submissions)
        return self.ws.publish(base, "base_features")

    @cached_property
    def extended(self) -> DataFrame:
        return self.ws.publish(enr.attach_course_difficulty(self.base_features), "extended")

    @cached_property
    def scored(self) -> DataFrame:
        """Extended rows with an average score: the rows every model sees."""
        return self.extended.where(F.col("average_score").isNotNull())

    @cached_property
    def vocabulary_table(self) -> DataFrame:
        return self.ws.publish(enc.fit_vocabulary(self.scored), "vocabulary")

    @cached_property
    def vocabulary(self) -> dict[str, list[str]]:
        return enc.collect_vocabulary(self.vocabulary_table)

    @cached_property
    def indicator_keys(self) -> list[str]:
        return enc.indicator_keys(self.vocabulary)

    @cached_property
    def encoded_flat(self) -> DataFrame:
        flat = self.scored.select(
            *ENROLMENT,
            *ENCODED_NUMERIC,
            *enc.flat_indicator_exprs(self.vocabulary),
        )
        return self.ws.publish(flat, "encoded")

    def _with_indicator_map(self, flat: DataFrame) -> DataFrame:
        return flat.select(
            *ENROLMENT, *ENCODED_NUMERIC, enc.map_from_flat(self.vocabulary).alias("indicators")
        )

    @cached_property
    def encoded(self) -> DataFrame:
        """Encoded rows with the indicators as one ``map<string,double>`` column."""
        return self._with_indicator_map(self.encoded_flat)

    @cached_property
    def bounds_table(self) -> DataFrame:
        return self.ws.publish(enc.fit_min_max(self.encoded_flat), "scaler_bounds")

    @cached_property
    def bounds(self) -> dict[str, tuple[float | None, float | None]]:
        return enc.collect_bounds(self.bounds_table)

    @cached_property
    def scaled_flat(self) -> DataFrame:
        return self.ws.publish(enc.scale_features(self.encoded_flat, self.bounds), "scaled")

    @cached_property
    def scaled(self) -> DataFrame:
        return self._with_indicator_map(self.scaled_flat)

    @cached_property
    def horizon_values(self) -> DataFrame:
        """The horizon views with ``indicators`` as an array of values in the order of the vocabulary: the
        names, which are the same in every row, aren't stored with each."""
        values = enc.values_from_flat(self.vocabulary)
        raw, scaled = (flat.select(*ENROLMENT, *ENCODED_NUMERIC, values.alias("indicators"))
                       for flat in (self.encoded_flat, self.scaled_flat))
        both = enc.cut_horizons(raw, "raw").unionByName(enc.cut_horizons(scaled, "scaled"))
        return self.ws.publish(both, "horizons", partition_by=["variant", "horizon"])

    @cached_property
    def horizons(self) -> DataFrame:
        return self.horizon_values.withColumn("indicators", enc.map_from_values(self.vocabulary))

    def training(self, test_percent: int = DEFAULT_TEST_PERCENT, seed: int = DEFAULT_SEED) -> DataFrame:
        """Training rows of every horizon, with a split that is the same in every horizon."""
        name = f"training_p{test_percent}_s{seed}"
        if name not in self.__dict__:
            raw = self.horizons.where(F.col("variant") == "raw").drop("variant")
            rows = enc.training_features(raw, self.vocabulary)
            # Every horizon has the same enrolments, so one of them decides the split.
            cutoffs = split_cutoffs(rows.where(F.col("horizon") == 1), ENROLMENT, ["label"], test_percent, seed)
            split = with_split(rows, cutoffs, ENROLMENT, seed)
            self.__dict__[name] = self.ws.publish(split, name, partition_by=["horizon"])
        return self.__dict__[name]

    def training_at(self, horizon: int, **kw) -> DataFrame:
        return self.training(**kw).where(F.col("horizon") == horizon)


HORIZONS = list(range(1, FEATURE_MONTHS + 1))
