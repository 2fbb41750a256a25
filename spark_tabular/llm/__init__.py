"""Corpus operators for preparing training text: cleaning, de-duplication, mixing and packing."""
