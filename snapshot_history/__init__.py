"""Turn daily inventory snapshots into queryable history with Spark.

The package conforms differently shaped daily feeds to one layout, loads them
into a partitioned tracking fact with keys, lineage and a row fingerprint, and
derives a type-2 slowly changing dimension that records attribute changes,
reporting gaps and entities that stop reporting.

Layout:

* ``functions``  -- ``Column`` builders (keys, fingerprints, date keys).
* ``sources``    -- the station model (schemas, feed layouts) and storage I/O.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- jobs over a folder of tables: loads, rebuilds and reports.
* ``streaming``  -- Structured Streaming versions of the load and the rebuild.
"""

__version__ = "0.1.0"
