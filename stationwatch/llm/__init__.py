"""Preparing text corpora for language-model training.

Each module holds one operator: near and exact de-duplication, repeated-line
removal, toxicity and quality scores, personal data, benchmark passages,
mixing, sharding and training-order output. They take DataFrames with a
document id and a text and return DataFrames; `queries` applies them to a
folder of tables.
"""
