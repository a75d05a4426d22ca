"""Corpus preparation for training language models, on Spark DataFrames."""
