"""Structured Streaming variants of the incremental jobs.

Each job reads a landed table as a file stream, processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint under the session's checkpoint
folder, so a restart resumes where it stopped. Every batch write is idempotent (a replayed
batch overwrites its own output or re-merges the same rows), which gives exactly-once results.
"""
