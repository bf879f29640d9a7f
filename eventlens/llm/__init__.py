"""Preparation of text corpora for language-model training: cleaning,
de-duplication, mixing, packing, archives and chat formatting."""
