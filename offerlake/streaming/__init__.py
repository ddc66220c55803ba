"""Streaming jobs that update tables incrementally.

None of these jobs uses a watermark, because late data must never be dropped. Each processes the
available data and returns; calling it again with the same checkpoint resumes where it left off.
"""
