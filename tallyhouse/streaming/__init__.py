"""Structured Streaming jobs that update tables incrementally.

No stream uses a watermark. Duplicates can arrive at any time and late rows must still be counted,
so evicting old ids from state or dropping late rows would corrupt stock and revenue.
"""
