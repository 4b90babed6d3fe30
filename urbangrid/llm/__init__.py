"""Preparation of text corpora for language-model training.

Each module holds one operation on documents, pages or conversations; ``queries``
applies them to the tables of a data folder.
"""
