"""Structured Streaming forms of the change feed and quote intake jobs.

Every consumer has its own checkpoint. Outputs are written per micro-batch into a
folder named by the batch id, by overwrite, so a batch that Spark runs again after a
failure replaces its own output instead of adding to it.
"""
