"""Text corpus preparation for language-model training: filter, deduplicate, sanitise, mix, shard and tokenise.

Nothing else in the library imports this package. Operators that add columns preserve all input columns, except
that a new column overwrites an existing one of the same name.
"""
