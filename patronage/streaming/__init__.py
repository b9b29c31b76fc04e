"""Structured Streaming jobs that update tables as files arrive.

None of these jobs sets a watermark. Line items can arrive weeks late, with corrections later still,
and a watermark would drop those rows.
"""
