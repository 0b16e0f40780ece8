"""Operators that turn a raw text corpus into training data. Nothing else in mapslice depends on them.

Documents are a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- each input row produces one output row, even if its id is null or duplicated, and other columns are preserved;
- null text is treated as empty, and text is never truncated;
- an output column replaces an input column of the same name, and no other name collisions can occur;
- empty input produces empty output.
"""
