"""Structured Streaming jobs over delivered files.

Each job reads a landing folder of delivered Parquet files as a stream and
applies every micro-batch with ``foreachBatch`` to stored tables using
upserts that are idempotent.  Progress lives in the query's checkpoint, so a
restarted query resumes where it stopped; a micro-batch replayed after a
failure rewrites the same rows and changes nothing.
"""
