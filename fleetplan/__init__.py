"""fleetplan: server inventory reconciliation and capacity planning on Spark.

The package merges overlapping server inventories into one clean server table,
classifies every server against an ordered rule table, works out how many
machines of each hardware class are needed and publishes planning reports.
Every step is a DataFrame-to-DataFrame function, so the whole job runs as
Spark plans that partition, shuffle and spill like any other Spark job.

Subpackages:
    sources    reading landed sheets, landing and validation, workbooks, sinks
    functions  column expressions (text cleaning, CPU speed parsing, host keys)
    operators  reusable relational building blocks (de-duplication, skew-safe
               joins, rule evaluation, cross-tabs, bin packing)
    plans      the reconcile, classify and report jobs
    streaming  Structured Streaming versions of landing and classification
"""

__version__ = "0.1.0"
