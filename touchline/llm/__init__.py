"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages): its general
function and the query that applies it to a whole table folder."""
