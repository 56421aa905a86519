"""orderlens: retail order and customer analytics on Spark.

The package cleans raw order lines, signups and the product catalogue, then
computes revenue trends, seasonality, product rankings, repeat-purchase
behaviour, RFM segments, cohort retention and churn. Every operator is a
function from DataFrames to a DataFrame, so Catalyst sees one plan per job.

Subpackages:

- ``sources``: declared schemas, raw-table readers, landing and CSV export.
- ``functions``: column expressions shared by the operators (blank tests,
  date parsing, rounding, quantile buckets).
- ``operators``: the analyses themselves.
- ``plans``: jobs that read tables from a folder, run operators and write
  results.
- ``streaming``: Structured Streaming versions of the order jobs.
"""

__version__ = "0.1.0"
