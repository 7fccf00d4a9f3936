"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`orderflow.llm.jobs`
applies them to a folder of tables.
"""
