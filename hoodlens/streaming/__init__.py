"""Incremental jobs on Structured Streaming.

Each job reads its input as a file stream, keeps its state in the streaming
checkpoint (so a restart resumes without losing or repeating input) and writes
with ``foreachBatch`` in a way that a replayed micro-batch rewrites the same
result.  ``trigger(availableNow=True)`` processes what has arrived and stops,
which suits a nightly schedule; a continuous trigger works the same way.
"""
