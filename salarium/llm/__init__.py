"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole tables:
archives, language identification, duplicate removal, decontamination,
quality rules, chat formatting, sharding and sequence packing.  Nothing
outside this package imports it.
"""
