"""Operators that prepare text corpora for model training: language, quality, mixing, search,
tokens, duplicates and secrets. Nothing else in the library depends on this subpackage."""
