"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Documents are DataFrames with ``doc_id`` (integer) and ``text`` columns. Every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Other columns are ignored, regardless of name. Reports have a fixed schema; filters preserve the input schema.
- Documents are ordered by ``doc_id``, nulls last, and then by a hash of the text. This ordering breaks all ties.
- Empty input produces an empty result with the usual schema.
"""
