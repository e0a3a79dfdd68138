"""quotebill: report-cost billing for insurance agencies, built on Spark DataFrames.

An insurer orders third-party driver reports (MVR, CLUE) while an agency prepares a
quote. Every month the cost of those reports is billed back to agencies that turned
too few quotes into policies. This package holds the jobs that do that work:

* ``operators`` -- DataFrame -> DataFrame building blocks (billing, ledger analytics,
  request intake, change feed, bind counters).
* ``functions`` -- column expressions (dates, lenient numbers, keys, tagged JSON).
* ``sources`` -- fixed-schema readers and idempotent writers (ledger, CSV extract,
  report Parquet, audit log).
* ``plans`` -- end-to-end jobs that read the tables under a folder and return results.
* ``streaming`` -- Structured Streaming forms of the change feed and intake jobs.
"""

__version__ = "0.2.0"
