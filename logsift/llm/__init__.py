"""Preparation of language-model training data: quality, toxicity, copies, mixing, token counts, packing and chat text.

Every operator takes and returns DataFrames and names its input columns as
arguments. The functions that take `(spark, tables_dir)` apply an operator with
its production settings to the tables in that folder.
"""
