"""Structured Streaming jobs: the monthly sales report over arriving orders and lines,
and the cleaned review table maintained by upserts."""
