"""Structured Streaming jobs. Each stores its tables and its checkpoint under one path.

A job's `start` takes streaming DataFrames and keyword arguments for Spark's `trigger`, and `read`
returns the current stored result. Restarting on the same path resumes from the checkpoint without
losing or duplicating input.
"""
