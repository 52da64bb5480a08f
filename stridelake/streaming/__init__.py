"""Structured Streaming jobs that maintain tables incrementally.

Watches can sync days or months late and history gets backfilled, so no job uses a watermark:
results are independent of arrival order and batch boundaries. Each job stores its checkpoint in its
output folder and resumes from it on restart.
"""
