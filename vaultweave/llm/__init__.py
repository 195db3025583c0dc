"""Corpus preparation for language-model training: filtering, deduplication,
decontamination, text extraction, sharding and packing.  Nothing else in the
library imports this subpackage."""
