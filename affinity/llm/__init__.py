"""Preparing text corpora for language-model training: filtering, deduplication, sharding, packing, archives."""
