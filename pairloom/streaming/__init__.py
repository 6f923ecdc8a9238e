"""Structured Streaming jobs that incrementally update tables as preference lists, edits and instance files arrive.

Late and duplicate input must be handled however late it arrives, so no job uses a watermark.
"""
