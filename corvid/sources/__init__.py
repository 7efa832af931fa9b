"""Readers: raw line tables, text folders, record files, vectors and stored indexes."""
