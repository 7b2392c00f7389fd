"""Operators that prepare a text corpus for language model training.

Per-text operations are column functions, and cross-document operations are DataFrame transformations.
Nothing else in the library imports this package. Unless an operator documents otherwise:

* Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
* Texts are processed whole. Task memory scales with the longest text, not with the number of texts.
* A document is identified by ``(doc_id, text)``. Duplicate rows count as one document and each receives its result.
  Different texts with the same id are separate documents, in a deterministic but arbitrary order. Null ids sort first.
* Other columns, regardless of name, are passed through unchanged or ignored.
* Empty input produces an empty result with the usual schema.
"""
