"""Streaming jobs that incrementally update stored results as new files arrive.

None of them uses a watermark, because corrections can arrive years late.
"""
