"""billwright: change-log analytics and freight billing on Spark DataFrames.

The package rebuilds the current state of four captured change logs (orders,
stops, order-to-movement links and movements), selects the orders that can be
invoiced, flags them through an order service, keeps an audit table of the
outcomes and manages the staged copies of the change files.

Layout:

* ``sources``   - declared table schemas, change-file manifests, CSV export.
* ``functions`` - column expressions (hour arithmetic, path splitting, JSON patch).
* ``operators`` - DataFrame -> DataFrame building blocks (snapshots, joins, audits).
* ``plans``     - end-to-end jobs composed from operators (candidate selection, runs).
* ``streaming`` - Structured Streaming versions of ingestion and maintenance jobs.
* ``jobs``      - one callable per named job, taking ``(spark, root)``.
"""

__all__ = ["jobs"]
