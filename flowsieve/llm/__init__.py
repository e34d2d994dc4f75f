"""Text corpus preparation for language-model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
