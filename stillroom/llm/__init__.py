"""Corpus preparation for LLM training: filtering, cleaning, tokenisation and sequence packing.

Operators read the ``doc_id`` and ``text`` columns. Null text is treated as empty, texts are never
truncated, and empty input produces empty output. Added columns overwrite existing columns of the
same name.
"""
