"""Structured Streaming versions of the running counters and the current-orders table.

Each job reads a table as a stream of files, keeps only what must be remembered
(distinct keys, in the state store; or the current-orders versions), writes through a
checkpointed sink and returns the running result as a batch DataFrame.  Late rows are
never dropped: no watermark is set, because the counts must equal the batch reports.
"""
