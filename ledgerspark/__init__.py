"""ledgerspark: household-ledger ingest, classification and reporting on Spark.

The package turns worksheet exports and CSV snapshots into a typed ledger
table, labels each transaction as income or expense, and reports money flows
per period, book, payee, store and account.  Every job is a Spark
DataFrame plan; Python code inside tasks is limited to small helpers such as
parsing one CSV text or normalising one Unicode string.

Layout:

* ``functions``  column expressions (type labels, exact money sums, calendar
  checks, worksheet cell parsing).
* ``sources``    readers and writers: parquet tables, worksheet exports, CSV
  snapshot text and files, catalog tables and views.
* ``operators``  reusable DataFrame operators (profit-and-loss aggregation,
  exact distributed quantiles, connected components, run detection).
* ``plans``      the jobs: each public function takes ``(spark, data_dir)``
  and returns a DataFrame.
* ``streaming``  Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
