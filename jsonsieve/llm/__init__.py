"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and,
where it matters, ``source`` and ``lang``). :mod:`jsonsieve.llm.queries` applies them
with production parameters to the ``documents`` table of a folder.
"""
