"""Cleaning and preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, any other
columns) or vectors and returns a DataFrame; the work runs in Spark tasks over
bounded Arrow batches.
"""
