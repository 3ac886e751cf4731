"""Structured Streaming jobs over the request log, the audit trail and reviews.

Every job reads its table as a file stream, keeps progress in a checkpoint
folder so a restart resumes without loss or duplicates, and has a reader that
returns the job's current result.
"""
