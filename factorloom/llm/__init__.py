"""Operators that prepare a raw text corpus for language model training.

Operators read `doc_id` and `text` from a DataFrame and ignore all other columns, regardless of
name. Null text is treated as empty. Words are delimited by ASCII whitespace. Conversation and
embedding operators follow the same conventions for their own input columns. Nothing else in the
library depends on this subpackage.
"""
