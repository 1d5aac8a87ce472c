"""Operators for preparing language-model training data.

URL filtering, quality and toxicity scoring, duplicate removal, licence
scans, nearest-neighbour search, language-model scoring, decontamination and
tokenisation. Each module holds one operator on DataFrames;
``spindle.llm.queries`` applies them to the tables of a folder.
"""
