"""Payment analytics on Spark.

Loads raw payment data (customers, merchants, payment methods, transactions,
refunds, disputes and lifecycle events), cleans it, checks its quality and
builds KPI marts and a star schema, all as DataFrame transformations.

Layers:

* ``paymetrics.sources``   -- declared raw schemas, readers, the failure-code
  lookup and the day-partitioned raw store (land, replace a day, backfill).
* ``paymetrics.functions`` -- column expressions: nanosecond times, money,
  Unicode-aware cleaning and exactly rounded rates.
* ``paymetrics.operators`` -- staging, intermediate models, marts, star schema,
  data-quality checks, lifecycle events, KPI reports and data audits.
* ``paymetrics.plans``     -- end-to-end jobs: full build, daily loads,
  incremental refresh and one entry function per report.
* ``paymetrics.streaming`` -- Structured Streaming ingestion of events and
  payments with exactly-once, restartable sinks.
"""

__version__ = "0.1.0"
