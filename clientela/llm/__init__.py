"""Preparing text corpora for language-model training.

Cleaning (secret removal, quality and toxicity scores, near-duplicate groups,
benchmark decontamination, Merkle fingerprints), storage (WARC archives,
searchable token files) and delivery (shards, packed training sequences).
Each module offers operators over DataFrames and one job that applies them to
the ``documents`` or ``pages`` table of a data folder.
"""
