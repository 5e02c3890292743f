"""Readers for input directories, landing files and lookup tables."""
