"""Preparing web text for language-model training: filters, deduplication, scans, packing and sharding."""
