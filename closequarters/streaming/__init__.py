"""Streaming jobs: report files and position reports processed as they arrive.

Every job is a micro-batch processor for Structured Streaming's `foreachBatch`
that keeps versioned Parquet tables exactly-once and resumes from its checkpoint.
"""
