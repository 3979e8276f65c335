"""tenantlens: governance analytics for a data-platform tenant, built on Spark.

From daily inventory listings, landed per-parent lookups, audit activity, refresh and
job run records, per-item usage snapshots and 30-second capacity buckets, the library
keeps day-grain version histories, loads increments idempotently, joins records to the
state that held at the time, and builds a star schema with report measures and a
capacity forecast. Every operator is a ``DataFrame -> DataFrame`` function; the
``tenantlens.jobs`` module composes them into named jobs over a folder of tables.
"""

__version__ = "0.1.0"
