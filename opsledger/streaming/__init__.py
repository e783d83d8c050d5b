"""Structured Streaming plumbing shared by the running aggregates.

- ``replay``: feed a table to a stream as files arriving in a landing folder.
- ``changelog``: replay-safe per-batch sinks and latest-value reads.
- ``runs``: start a query on a checkpoint, drain what is available, stop.
- ``store``: tables kept as numbered, committed versions for merges.
"""
