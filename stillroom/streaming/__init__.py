"""Structured Streaming jobs.

Each call processes new input files, updates the tables under ``out_dir`` and returns the current
result. Late data is never dropped, so no watermarks are used.
"""
