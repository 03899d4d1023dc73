"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Each job stores its tables and checkpoint in an ``output`` directory. ``start`` takes the input
stream and returns the running query. Use ``read`` or the job's tables to get the current results.
"""
