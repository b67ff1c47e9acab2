"""rentscope: short-term rental market analytics on Apache Spark.

The package turns raw rental scrapes (listings, a daily availability calendar
and guest reviews, one set of files per city and snapshot date) into cleaned,
typed tables partitioned by city and snapshot date, and answers market
questions about prices, availability, property mix, hosts and review activity.

Every function takes and returns Spark DataFrames; the caller owns the
SparkSession.  Layers:

* ``rentscope.functions``  column expressions (null tokens, text, prices, dates)
* ``rentscope.operators``  table-level cleaning and the per-listing price roll-up
* ``rentscope.sources``    raw tables, landed files, CSV parsing, partitioned tables
* ``rentscope.plans``      the market analyses, snapshot history and batch flows
* ``rentscope.streaming``  incremental versions of the ingestion and reports
* ``rentscope.jobs``       one ``(spark, data_dir)`` entry point per report
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
