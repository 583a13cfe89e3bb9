"""Preparing text corpora for language-model training: identify, deduplicate, clean, mix,
shard, format and encode documents.

Every operator takes DataFrames and plain parameters and returns DataFrames. Functions
that take ``(spark, data_dir)`` apply an operator to the whole ``documents`` (or
``conversations``) table of a folder.
"""
