"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``reports`` holds the queries that apply them to whole tables.
"""
