"""Operators that prepare a text corpus for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or duplicated. A document is identified by its id and text, so rows that match on both are the
  same document and get the same result. Documents are ordered by id, nulls last, and then by a hash of the text.
- Empty input produces an empty result with the usual schema.
- Other columns never affect the result. Where an operator passes them through, any column with the same name as an
  output column is overwritten, and the rest are unchanged.

Nothing else in ``kerbside`` imports this package.
"""
