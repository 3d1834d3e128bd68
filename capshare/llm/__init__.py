"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of *documents* with `doc_id` and `text` columns, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by `doc_key`, a composite key of its id and text. Ids may therefore be
  null or repeated, and rows with the same id and text are duplicates of one document.
- An operator reads only its documented columns. Others cannot collide with its internal columns.
- Empty input returns an empty result with the usual schema.

Nothing outside this subpackage imports it.
"""
