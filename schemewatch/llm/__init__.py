"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The text operators take *documents*: any DataFrame with `doc_id` and `text` columns. They share these rules:

- Null text is treated as an empty string. Texts are always read in full, so a task's longest text must fit in memory.
- The output has one row per input row, and empty input produces empty output.
- Rows with the same `doc_id` and `text` are one document and get the same result. A null `doc_id` sorts last.
- Other columns pass through regardless of name, unless overwritten by an output column of the same name.

Corpus-wide counts of words and linked tokens do not deduplicate their input, so duplicate rows are counted each time.
"""
