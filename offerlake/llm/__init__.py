"""Text corpus preparation for LLM training: filtering, scanning, deduplication and mixing.

Nothing else in the library depends on this package.
"""
