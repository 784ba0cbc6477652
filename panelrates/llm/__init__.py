"""Text preprocessing for LLM training: filtering, deduplication, scanning, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, an operator treats null text as empty, processes texts of any length in full, returns one row per input
row even for null or duplicate ids, and returns empty output for empty input. Operators that add columns overwrite
existing columns of the same name; the others ignore any columns they do not use.
"""
