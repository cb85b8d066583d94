"""Structured Streaming jobs.

Each job stores its tables and checkpoint in its own folder. ``start`` takes the streaming input
and resumes from the last checkpoint; ``read`` returns the results so far.
"""
