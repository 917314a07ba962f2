"""Preparing text for training language models: quality rules, benchmark
decontamination, line, passage and near-duplicate removal, tokenizing,
sharding, replacing personal data, and chat formatting.

Every operator takes and returns DataFrames; ``quill.llm.jobs`` applies them to
the ``documents``, ``benchmark`` and ``conversations`` tables.
"""
