"""Inspect and maintain the store: audits, compaction, change history and variant call reconstruction."""
