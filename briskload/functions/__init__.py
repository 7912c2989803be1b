"""Column expressions: date parsing, text cleaning and nested-list codecs."""
