"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one result, including duplicate rows and rows with a null ID.
- Extra columns pass through. An input column with the same name as an output column is replaced.
- Empty input produces an empty result with the usual schema.
"""
