"""Structured Streaming jobs that read incoming Parquet files from a directory.

Each job stores its checkpoint under its output directory and writes every micro-batch idempotently. When restarted
with the same directory, it resumes without losing or duplicating rows. No job uses a watermark, because corrections
can arrive weeks late and must still be processed.
"""
