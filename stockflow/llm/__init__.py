"""Text preprocessing for language-model training: scoring, deduplication and tokenization.

Operators take a DataFrame with a `text` column and, where documents are compared or labelled, an
integer `doc_id`. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, so duplicates and rows with null ids are preserved;
* other columns pass through, but an output column overwrites an input column of the same name;
* empty input produces an empty result with the same output schema.
"""
