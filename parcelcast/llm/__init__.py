"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` are processed normally but never match a label.
- Duplicate rows are preserved unless the operator documents otherwise.
- Output columns overwrite input columns of the same name. Extra input columns do not affect the result.
- Empty input produces an empty result with the usual schema.
"""
