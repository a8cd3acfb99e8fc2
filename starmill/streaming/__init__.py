"""Streaming jobs. Like batch jobs, each is a function ``(spark, base, config)``.

A job processes new files in the feed directory, updates its output tables, and returns their
contents once it has caught up. When restarted with the same ``paths.output_dir``, it resumes from
its checkpoint with exactly-once semantics.
"""
