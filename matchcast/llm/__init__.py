"""Operators that turn a raw text corpus into training data for language models.

Document rows have an integer ``doc_id`` and a ``text``; embedding rows have a ``vec_id`` and an
``embedding``. Every operator appends its output columns to the input columns, replacing any input
column of the same name.
"""

from matchcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
