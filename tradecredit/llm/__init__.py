"""Prepare text corpora for language model training: filter, score, deduplicate, encode, pack.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have the columns ``doc_id`` and ``text``. Null text is treated as an empty string.
- Row-wise operators return every input row, including duplicates, with their output columns
  added. These replace input columns of the same name; all other columns pass through.
- Texts are always processed in full, and an empty input produces an empty result.
"""
