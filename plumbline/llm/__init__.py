"""Preparing text corpora for language-model training.

Each module holds one operation over DataFrames: exact and near duplicates, repeated passages,
personal data, toxicity, mixing of sources, vector search, token counts, byte-level encoding and
chat formatting. Operations take the documents (``doc_id``, ``text`` and any other columns) and
their parameters; the functions of ``(spark, tables_dir)`` run them over a folder of tables.
"""
