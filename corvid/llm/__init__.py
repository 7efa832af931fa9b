"""Operators that prepare text corpora for training language models.

Archive conversion, deduplication, decontamination, quality and toxicity
filters, token counting, chat formatting, packing, sharding and exact vector
search. Every operator takes DataFrames and returns DataFrames; ``jobs`` holds
the same operators applied to stored tables. Nothing else in corvid imports
this subpackage.
"""
