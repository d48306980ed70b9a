"""Structured Streaming jobs.

Each job processes all available files and then returns its result. When rerun with the same ``out``
directory, after an interruption or on a schedule, it resumes from its checkpoint and processes only new data.
"""
