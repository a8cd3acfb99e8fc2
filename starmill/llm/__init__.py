"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing
else in Starmill imports this package.
"""
