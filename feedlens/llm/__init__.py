"""Operators that prepare text for training language models.

Near-duplicate detection, quality and toxicity classifiers, token counts, sequence
packing, chat formatting, web archives, benchmark decontamination, language
identification and exact vector search.  Each module holds one operator that takes
and returns DataFrames; ``jobs`` applies them to stored tables.
"""
