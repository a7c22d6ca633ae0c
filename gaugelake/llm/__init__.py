"""Operators that prepare a text corpus for language model training. The rest of the library doesn't depend on them.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Rows with a null id are processed normally and sort last.
- Rows with the same id but different text are distinct documents. Rows with the same id and text get the same result.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, whatever their names. Functions that filter or edit rows pass them through unchanged.
"""
