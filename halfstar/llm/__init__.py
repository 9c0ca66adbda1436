"""Prepare text corpora for training language models: filter, deduplicate, score, mix and tokenize.

Operators take a DataFrame of documents with `doc_id` and `text`. They select only the columns they
need, so extra input columns never collide with their internal ones. Ids may be null and rows may be
duplicated: every input row is treated as a document.
"""

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)
