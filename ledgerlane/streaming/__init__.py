"""The ingest and conversion as Structured Streaming queries.

Landing drops arrive as a stream of new files; each micro-batch is judged
against the ledger and destination grown by earlier micro-batches, and the
results feed a running outcome count and a streaming conversion.
"""
