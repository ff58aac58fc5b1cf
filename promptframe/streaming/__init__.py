"""Structured Streaming versions of the jobs.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder, and writes to a sink that tolerates replays: Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writing each
micro-batch to its own ``batch_id=N`` folder with overwrite, so a batch that is
run again after a failure replaces its own output instead of adding to it.
``drain`` runs a query with ``availableNow`` and waits, which gives the
"final result once the stream is drained".
"""
