"""Preparing text, vectors and conversations for model training: filters, deduplication, packing, search."""
