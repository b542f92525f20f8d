"""Corpus preparation for LLM training: scanning, filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with the columns `doc_id`, `text` and, for mixing, `source`.
Unless an operator documents otherwise:

- Texts are never truncated. A null text is treated as empty, and invalid UTF-8 as U+FFFD.
- Every row gets a result, including duplicates and rows with null ids. Empty input gives empty
  output.
- Extra columns pass through, but a result column overwrites an input column of the same name.

Nothing else in the library depends on this subpackage.
"""
