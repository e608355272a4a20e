"""hearth: housing-affordability analytics as Spark DataFrame jobs.

The package decodes landed API responses (national and regional time series,
a yearly survey, a wide monthly home-value index), cleans them, averages them
to calendar years, joins them into one region-by-year panel and answers the
panel's questions: summaries, rankings, histories, trends and data quality.

Layers:

* ``functions``  column expressions (strict number and date parsing, rounding)
* ``sources``    landed-table readers, payload decoders, file sinks, storage
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, upserts,
                 yearly means, joins, rankings, rule counts)
* ``plans``      the jobs: each takes ``(spark, source_dir, ...)`` and returns
                 a DataFrame, writing staged tables where the job calls for it
* ``streaming``  Structured Streaming versions of the ingest and panel jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
