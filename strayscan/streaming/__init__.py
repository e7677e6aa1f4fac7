"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, and returns a running `StreamJob`.
When restarted with the same directory, it resumes from its checkpoint with exactly-once semantics.
With a trigger `interval` such as "1 minute" it keeps running; without one it stops after processing
all available data.
"""
