"""Batch jobs: each reads its input, composes operators, and overwrites named tables under an output directory.

A job's outputs depend only on its inputs, so to recover from a failure, rerun the job.
"""
