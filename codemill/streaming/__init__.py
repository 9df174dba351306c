"""Streaming jobs that update tables incrementally as files arrive.

Workbooks can arrive months late and must not be dropped, so no stream uses a watermark. Results are
independent of input order and batching, and a restarted stream resumes where it stopped.
"""
