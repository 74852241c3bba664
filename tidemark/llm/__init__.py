"""Text preprocessing for language-model training: extract, classify, deduplicate, decontaminate, mix, encode and shard.

Nothing else in the library imports this package.
"""
