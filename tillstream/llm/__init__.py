"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Unlike the other packages, it runs Python on
the executors, so they need numpy, pandas, pyarrow, tokenizers and xxhash.
"""
