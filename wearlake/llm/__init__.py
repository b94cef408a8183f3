"""Corpus preparation for language-model training: extraction, filtering, deduplication,
decontamination, tokenisation, search and sharding of text tables.

Every operator takes and returns DataFrames, covers all rows, and keeps the columns
it is given; a column that an operator adds replaces one of the same name."""
