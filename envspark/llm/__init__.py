"""LLM training data preparation: text extraction, filtering, deduplication and sequence packing.

Nothing else in the library depends on this subpackage.
"""
