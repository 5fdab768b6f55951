"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Empty input produces empty output.
- Other columns may have any name. Operators that return documents pass them through, overwriting
  any that share a name with an added column.
"""
