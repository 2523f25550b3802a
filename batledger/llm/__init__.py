"""Text corpus preparation for LLM training: filtering, deduplication, redaction and packing.

Every operator takes a DataFrame with `doc_id` (long) and `text` (string). Null text is treated as
empty. Extra input columns never collide with an operator's own: reports omit them, and operators
that return documents pass them through. Nothing else in the library imports this package.
"""
