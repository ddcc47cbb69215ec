"""Operators that turn a corpus of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Edge cases are handled consistently:

- Null text is treated as empty. Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Each ``doc_id`` identifies one text. Rows may be repeated, and each repeat counts as a duplicate.
- Texts are never truncated. An empty input table produces an empty result.
- Extra columns never affect the result. When an operator passes them through, its output columns
  overwrite any with the same name.
"""
