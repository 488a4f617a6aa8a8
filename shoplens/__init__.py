"""shoplens: click-stream analytics and top-N recommendation jobs on Spark.

The package turns an online shop's raw event log into interaction and product
tables, answers descriptive questions about users, products and purchases,
builds the sparse user-item matrix in long form, and trains and evaluates
recommenders (implicit ALS, item- and user-based collaborative filtering,
association rules, hybrids and baselines).  Every job is a DataFrame plan, so
Catalyst and AQE choose the physical strategy.

Layout:
  sources/    table readers, CSV parsing and export, partitioned ingest
  functions/  column expressions shared by all jobs (event kinds, hashes, bins)
  operators/  reusable DataFrame operators (ranking, medians, top-N, dimension)
  plans/      the named jobs, one module per subject
  streaming/  Structured Streaming versions of ingest and live counters
"""

__version__ = "0.1.0"
