"""Structured Streaming jobs that incrementally update tables.

Records can arrive years late and must never be dropped, so none of these jobs uses a watermark.
"""
