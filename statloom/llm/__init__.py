"""Operators that turn a raw corpus into training data for a language model.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and processes texts of any length
without truncation. Unless documented otherwise, edge cases are handled as follows:

* null text is treated as empty, and null is a regular source, host or language value;
* a null or duplicate ``doc_id`` is allowed, in which case rows are distinguished by their text;
* empty input produces an empty result with the usual schema;
* other columns are ignored regardless of name, and filters pass them through unchanged.
"""
