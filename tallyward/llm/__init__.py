"""Text preprocessing for LLM training: filtering, deduplication, mixing, packing, search and archives.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Nothing else in the library depends on this package.
"""
