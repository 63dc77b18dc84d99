"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames and can be used on its own;
``windowpane.llm.queries`` applies each one to a folder of tables.
"""
