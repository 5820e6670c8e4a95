"""Incremental jobs on Structured Streaming.

Each job reads its extract as a file stream, keeps per-key state in the
query's checkpoint, and appends every micro-batch's changed rows to an output
folder partitioned by ``batch_id``.  Appending never deletes anything, and a
micro-batch replayed after a failure appends identical rows again, which the
readers collapse: the current table is the latest row of each key.
"""
