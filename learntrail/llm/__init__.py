"""Text corpus preparation for language models: extraction, filtering, deduplication, scoring and tokenization.

Nothing else in the library depends on this package. Each operator selects only the columns it needs, so extra input
columns have no effect, regardless of their names. ``jobs`` applies each operator to a directory of tables.
"""
