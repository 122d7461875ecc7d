"""Structured Streaming jobs: spool ingestion, time-bucketed landing and
sliding-window counts with ranking.  Every job checkpoints to a folder on
shared storage, so a stopped job resumes without losing or repeating rows.
"""
