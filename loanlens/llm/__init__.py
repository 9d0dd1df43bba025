"""Prepare a text corpus for language-model training: filtering, deduplication, mixing, packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless noted
otherwise, null text is treated as empty, other columns are ignored regardless of name, and empty
input gives an empty result. Texts are always read in full; each task processes them in chunks of a
few megabytes, so memory usage scales with the longest text rather than the partition size.
"""
