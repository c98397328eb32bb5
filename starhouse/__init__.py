"""starhouse: build and maintain a retail star-schema warehouse with Spark.

The library turns full snapshots of operational tables (users, products) and
landed order rows into a Kimball star schema: a calendar dimension, an
insert-only user dimension, a history-keeping (type 2) product dimension and
an incrementally loaded sales fact.  Every operation is a DataFrame
transformation, so Catalyst plans the joins, pushes filters into the scans and
the work scales with the cluster.

Subpackages:

* ``functions``  column expressions (calendar parts, money, text, JSON)
* ``sources``    declared schemas, table readers, Parquet and JDBC I/O
* ``operators``  calendar, surrogate keys, dimensions, facts, checks, snapshots
* ``plans``      complete jobs over a folder of source tables
* ``streaming``  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
