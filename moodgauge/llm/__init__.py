"""Preparing text for language-model training: extraction, quality, duplicates, leaks, tokens, packing, shards."""
