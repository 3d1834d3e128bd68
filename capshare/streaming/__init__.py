"""Structured Streaming jobs that update output tables incrementally as files arrive.

Records can arrive several seasons late and must still be processed, so no job uses a watermark.
Each job's final table is independent of arrival order, micro-batch boundaries and restarts.
"""
