"""Preparation of text corpora for training language models.

Each module holds one operator over tables of documents or pages, and the job that runs it
over a whole table. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
