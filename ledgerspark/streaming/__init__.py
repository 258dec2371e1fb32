"""Structured Streaming jobs that incrementally update tables as input arrives.

Each `start_*` function takes streaming DataFrames and an output directory and returns the running query.
Progress is checkpointed in that directory, so restarting with the same directory resumes without losing or
duplicating rows. Late-arriving accounting data must always be processed, so no job sets a watermark.
"""
