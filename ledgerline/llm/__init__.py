"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents or pages: cleaning (line
templates, toxicity, quality rules, personal data, URL lists), deduplication,
benchmark decontamination, scoring, and laying the result out in shards and
training sequences. ``jobs`` applies them to stored tables.
"""
