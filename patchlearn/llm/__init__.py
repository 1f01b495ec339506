"""Preparing text corpora for language-model training.

Each module is one operator over a DataFrame of documents (``doc_id``,
``text`` and any further columns): quality rules, line and near-duplicate
removal, benchmark decontamination, language identification, tokenizing,
token files, sharding and chat formatting. ``queries`` applies them to whole
tables; ``corpus_pipeline.py`` at the top of the repository chains them.
"""
