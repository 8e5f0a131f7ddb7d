"""Incremental jobs on Structured Streaming: new files are processed once, in micro-batches.

Every job writes through ``foreachBatch`` into batch-partitioned logs: a batch only
adds its own partition, and a replayed batch (after a failure between the write and
the checkpoint commit) overwrites that same partition, so replays change nothing.
Tables are read as reductions of those logs, which makes the result independent of
the order in which files arrive.
"""
