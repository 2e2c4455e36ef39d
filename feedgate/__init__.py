"""feedgate: load delivered CSV feeds into keyed, month-partitioned tables with Spark.

A feed contract (header, type, key flag, output name and format per column) is turned
into native Spark column expressions once.  Every delivered record is then validated,
renamed, cast, deduplicated on its typed key and merged into a stored ORC table in
insert-only or upsert mode; every rejected record lands in one shared quarantine table
with its reason.  Loads run as batch jobs or incrementally through Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
