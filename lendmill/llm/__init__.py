"""Text preprocessing for language model training: filtering, deduplication, search, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they preserve all input
rows and columns and add their output columns, overwriting any with the same name. No other column names are reserved.
"""
