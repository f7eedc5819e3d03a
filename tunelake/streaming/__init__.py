"""Structured Streaming jobs that keep the tables current as landed data
arrives: distinct plays, activity counts, feature records and top lists."""
