"""Preparation of text corpora for language-model training: search, extraction, scoring, cleaning, mixing, packing."""
