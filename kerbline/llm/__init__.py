"""Operators that turn a large text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated.
- A null ``doc_id`` sorts last. Rows with a duplicate ``doc_id`` each produce their own output row.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns replaces existing columns of the same name and preserves all others.
"""
