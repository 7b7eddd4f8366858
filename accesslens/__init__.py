"""accesslens: Spark jobs over shared storage request logs.

Storage accounts write one JSON line per request into read, write and delete
log trees. A receiver mounts each sender's trees in a container (a share),
ingests them into an hour-partitioned table per share, and analyses the
traffic: volumes, latency, errors, callers, objects and data quality.

Modules:

* ``schema``     - the raw record schema and the 24-column share table schema.
* ``functions``  - column expressions (event time, byte ranges, path parts, ...).
* ``sources``    - readers for raw JSON log trees and the stored tables.
* ``operators``  - DataFrame -> DataFrame transformations and analyses.
* ``plans``      - whole jobs: ingest, refresh and the table-level queries.
* ``streaming``  - incremental ingest and live windowed counts.

``python -m accesslens`` runs the ingest, hour merges and table queries from
the command line.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
