"""Structured Streaming jobs: weekly loads processed as they land.

Each job is split in two: a pure transformation from a streaming DataFrame to
a streaming DataFrame, and a ``run_*`` function that starts it with a
checkpoint, a sink and an ``availableNow`` trigger (process what has landed,
then stop), so a scheduler can start it after every load and a restart
resumes from the checkpoint without reprocessing a file.
"""
