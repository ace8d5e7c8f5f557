"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and returns the running query. With a trigger `interval` it runs
until stopped; without one it processes the available data and terminates. Checkpoints are stored
with the tables, so a restarted job resumes where it left off. No watermarks are used, so late events
are never dropped.
"""
