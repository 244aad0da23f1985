"""Preparation of text corpora for language-model training: filtering,
deduplication, secret scans, mixing, tokenising, formatting and sharding.

Each module holds one operator; nothing else in the package imports them."""
