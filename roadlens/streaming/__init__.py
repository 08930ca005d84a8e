"""Structured Streaming jobs: continuous loads and continuously maintained reports.

Each job takes a streaming DataFrame (for example ``spark.readStream.parquet`` over a
landing folder), a checkpoint location and an output location, and returns the
started ``StreamingQuery``. Restarting with the same checkpoint resumes where the
previous run stopped.
"""
