"""Prepare training data for language models: filter, deduplicate, redact, tokenize, pack and archive.

Nothing else in the library depends on this subpackage. Token ids are passed between its operators as
*packed ids*: a binary value of little-endian unsigned 32-bit integers.
"""
