"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, redact, mix, tokenize, format and search large text tables.
They depend on the library's shared helpers; nothing outside this package depends on them.
"""
