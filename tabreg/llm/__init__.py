"""Operators for preparing large text corpora: identify, clean, deduplicate, mix, pack and search."""
