"""pitchlake: a Spark-native lakehouse for snapshot feeds of football matches.

Raw poll files (nested JSON envelopes, one per competition and poll) are kept
as an append-only bronze history with lineage, flattened, localised, enriched,
deduplicated and upserted into a current-state match table (silver), and
aggregated into daily per-league statistics (gold). Serving, audit and
analytics queries read those tables. Everything runs as DataFrame, Spark SQL
or Structured Streaming plans; nothing passes whole through the driver.

Sub-packages:

* ``functions``  column expressions (ids, kick-off times, goals, JSON, display)
* ``sources``    raw-file and table readers, the raw landing writer, table sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs (the medallion run, backfill, rebuilds, ingest)
* ``streaming``  file-arrival streams that keep the tables current
"""

__version__ = "0.1.0"
