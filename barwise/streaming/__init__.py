"""Structured Streaming jobs over landed vendor deliveries.

Each job reads landed files as a file stream (a folder, a file or a glob),
keeps its progress in a checkpoint, and runs to completion with
``trigger(availableNow=True)``, so it can be scheduled like a batch job and
restarted at any point: consumed files are never re-read, and a micro-batch
that was cut short is redone from the checkpoint. Writes to stored tables
are keyed upserts, so redoing a batch never duplicates rows.

No watermark is used: late corrections to old bars must still apply, so the
per-bar state (the latest delivery of each bar) is kept for good. Configure
the RocksDB state store provider for large histories.
"""
