"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` columns. Null text is treated as
empty, and invalid UTF-8 bytes as U+FFFD. Other columns pass through unchanged, unless an output
column with the same name overwrites them.
"""
