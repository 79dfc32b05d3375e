"""Structured Streaming jobs that incrementally update tables as files arrive.

Each entry point watches an ``inbox`` directory until stopped. Without an inbox, it backfills by replaying the recorded
table through the same stream and returns the result.
"""
