"""Preparing text corpora for language-model training, at cluster scale.

Near and exact duplicates, byte-pair encoding, quality, toxicity and language
classifiers, chat formatting, secret scans, sequence packing and nearest
neighbours. Each module holds one operator that takes and returns DataFrames;
:mod:`forumlens.llm.queries` applies them to whole tables. Nothing else in the
library imports this subpackage.
"""
