"""Prepare text corpora for language-model training: filter, deduplicate, scan and tokenize.

Operators take a table with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text
is treated as an empty string, texts are processed in full, each input row produces one output row
(so duplicate rows are preserved), empty input produces an empty result, and output columns overwrite
input columns of the same name.
"""
