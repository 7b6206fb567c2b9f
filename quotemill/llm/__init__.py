"""Text preprocessing for language model training: filtering, deduplication, extraction, search, tokenization and packing.

Nothing else in the library depends on this package.
"""
