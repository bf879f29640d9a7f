"""The jobs as Structured Streaming queries.

Each ``start_*`` function reads a log as a stream from a folder where new
Parquet files land, applies the same rules as the batch reports, writes to
retry-safe sinks and keeps its progress and state in ``checkpoint``, so a
restarted query resumes where it stopped without losing or doubling output.
"""
