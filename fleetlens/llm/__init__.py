"""Preparation of text corpora for language-model training: dedup, filters, fingerprints, tokens and packing.

Every operator takes a ``documents`` DataFrame with at least ``doc_id`` and ``text`` and keeps all its work in
Spark jobs; numpy only runs inside tasks, over one block of texts at a time.
"""
