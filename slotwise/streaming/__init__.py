"""Structured Streaming jobs over landing folders of readings and upload lines.

Every job reads files as they land (each file exactly once, tracked in the
checkpoint), keeps its state in the checkpoint and writes exactly-once without
rewriting files: Spark's file sink for append-only results, versioned appends
with a commit log inside ``foreachBatch`` for upserts and per-batch outputs.
"""
