"""Structured Streaming versions of the feed and label jobs.

Per-key state lives in Spark's checkpointed state store; each micro-batch's
changed keys are written by ``foreachBatch`` into a change log, one folder
per batch id, overwritten if a batch is replayed after a restart. The
current table is the newest change per key. No watermark drops rows, so
late rows are always applied.
"""
