"""Incremental jobs built on Structured Streaming.

Each job processes the data that has arrived since its last run, updates a table, and exits, so it can run on the
same schedule as the daily job. Progress is tracked in a checkpoint directory; after an interruption, the uncommitted
micro-batch is replayed, and all writes are idempotent. No job uses a watermark, so late data is never dropped.

A table is coupled to its checkpoint directory because micro-batches are identified by batch ID. Replace both or
neither.
"""
