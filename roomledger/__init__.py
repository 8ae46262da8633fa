"""Hotel reservation ingest and KPI reporting on Apache Spark.

The package turns raw room inventory snapshots and reservation JSON deliveries
into a validated, append-only version history, expands the current version of
every booking into nightly facts, and reports occupancy, net revenue and ADR per
hotel and night.  Everything is expressed with DataFrame / Spark SQL operators so
that Catalyst and adaptive execution plan the work on any cluster size.
"""

__version__ = "0.1.0"
