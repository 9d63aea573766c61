"""Preparing text for language-model training: archives, token files, packing, sharding, near copies, quality, privacy.

Every operator is a function over DataFrames. ``dupewise.llm.queries`` applies them to a folder of tables.
"""
