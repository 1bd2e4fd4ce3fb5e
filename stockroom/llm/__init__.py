"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over any DataFrame;
:mod:`stockroom.llm.jobs` applies them to the ``documents`` table.
"""
