"""Structured Streaming jobs over annotation deliveries.

Every job reads a folder of delivery files as a stream and keeps its results in batch logs: each
micro-batch writes its output into its own ``batch_id=N`` partition with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to it, and Spark's checkpoint
makes sure a committed batch is never run again. Current tables are read from the logs (latest row
per key, or the sum of increments).
"""
