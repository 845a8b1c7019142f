"""Text preprocessing for language model training: filtering, deduplication, tokenization and sequence packing.

Unless documented otherwise, each operator reads only the columns it documents and ignores all others,
regardless of their names. It returns one row per input row, including duplicates and rows with a null
id. Empty input produces an empty result with the usual schema.
"""
