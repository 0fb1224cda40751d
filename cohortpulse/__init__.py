"""cohortpulse: data-collection monitoring for longitudinal studies on Spark.

For every participant and data source the library answers one question: how
much was collected on each day since consent?  Sources are phone sensor files,
wrist-recorder exports, forms, imaging headers and the study file tree.  Every
operator is a ``DataFrame -> DataFrame`` transformation over all participants
at once; the per-participant calendar (study day, ISO weekday, time of day and
UTC offset) is computed with built-in Spark expressions.

Subpackages:

* ``functions``  column expressions: time zones, the study calendar, names.
* ``sources``    readers that turn raw tables into typed observations.
* ``operators``  reusable transformations: consent join, gap filling,
                 daily measures, time binning and coverage, imaging series.
* ``plans``      the summaries (one function per report) and their jobs.
* ``sinks``      report table and named CSV writers.
* ``streaming``  incremental upkeep of daily counts as files arrive.
"""

__version__ = "0.1.0"
