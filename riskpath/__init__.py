"""riskpath: predict and explain which enrolments are at risk of failing a course, on Spark.

The library turns seven raw extracts of an online course platform (enrolments, registrations,
courses, learning-environment sites, daily clicks, assessments and submissions) into one feature
row per enrolment, encodes and scales it, cuts it into "first k months" views, fits class-weighted
decision trees per view, scores them, and explains every prediction by its decision path and the
nearest leaf with the other outcome.

Layout:

- ``sources``: declared schemas, readers, stage-table workspace.
- ``functions``: column expressions (score parsing, 30-day months, row means).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: jobs that wire operators to the tables, one function per job taking
  ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the click and submission jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
