"""Operators that turn a raw text corpus and its embeddings into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer ``vec_id`` and an
``embedding``. Ids are expected to be unique, but each operator documents how it handles null and duplicate ids.
Nothing else in the library depends on this package.
"""
