"""Preparing text corpora for language-model training.

Each module holds one operation on DataFrames of documents, web pages or vectors;
`queries` applies them to the tables of a source folder.
"""
