"""orderflow: a PySpark library for a retail order flow.

It lands JSON order events from a topic in a raw layer, promotes them into
typed order tables, loads the customer and product dimensions, checks the
layers for duplicates, bad values and staleness, and answers the sales
questions of a dashboard. Every job is a lazy DataFrame plan, so the same
code runs on a laptop and on a cluster.

Packages:

* ``orderflow.functions`` - column expressions (JSON paths, typed field
  conversion, timestamps, stable ids).
* ``orderflow.operators`` - DataFrame -> DataFrame transforms: analytics,
  data-quality checks, event decoding and extraction, merges, generators.
* ``orderflow.sources`` - table readers and writers: Parquet tables, CSV
  seeds, the topic (Kafka or its file form), layers and reports.
* ``orderflow.streaming`` - Structured Streaming jobs: replay, ingest,
  promotion and incrementally maintained aggregates.
* ``orderflow.plans`` - named jobs of ``(spark, data_dir)`` that read the
  order-flow tables from a folder and return one result DataFrame.
"""

__version__ = "0.1.0"
