"""Corpus preparation for language model training: deduplication, filtering, scanning and mixing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- it returns one row per input row, with all input columns; result columns overwrite input columns of the same name;
- null text is treated as empty, and empty input produces empty output;
- rows with the same ``doc_id`` and ``text`` count as one document and all get the same result;
- rows that share only a ``doc_id`` (including null) are separate documents, and a null ``doc_id`` sorts last;
- texts are processed in full, regardless of length.
"""
