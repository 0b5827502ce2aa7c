"""Restartable Structured Streaming jobs built on the batch operators.

Each job reads a replayable source (Kafka, or a folder of stored records),
processes micro-batches with ``foreachBatch`` and writes every batch's
output to its own ``batch_id=N`` folder in overwrite mode. Spark's
checkpoint makes a restarted query re-run an unfinished batch with the same
input, and the overwrite makes that re-run replace, not repeat, its output.
"""
