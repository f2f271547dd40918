"""Streaming jobs that incrementally update the store's tables as input arrives.

Conflicts are resolved by arrival order and late rows are never dropped, so no job uses a watermark.
"""
