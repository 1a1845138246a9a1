"""quarry: batch and streaming analytics for a small web shop, on Spark.

The library covers usage billing from web-server access logs, a customer
register, football league results, workout records, a crawled link graph,
article text, short searchable documents and a column of integers.  Every
operator is a plain function from DataFrames (or a path) to a DataFrame, built
from Spark's own Column expressions so that Catalyst can prune, push down and
generate code for the whole plan.

Modules:

- ``quarry.sources``    readers for raw text, CSV and JSON Lines files and tables
- ``quarry.functions``  reusable Column expressions (splitting, counting, factors)
- ``quarry.operators``  the domain operators, DataFrame in, DataFrame out
- ``quarry.plans``      ready-made queries over a folder of tables, with SQL twins
- ``quarry.streaming``  Structured Streaming versions of the incremental jobs
- ``quarry.jobs``       command-line jobs that read inputs and write outputs
"""

__all__ = ["session"]
