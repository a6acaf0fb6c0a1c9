"""Readers and writers for corpus tables, file formats, stage checkpoints and keyed tables."""
