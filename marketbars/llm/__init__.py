"""Operators that prepare a text corpus for training language models.

Document tables have ``doc_id`` and ``text`` columns; a few operators also read ``lang`` or
``source``. Nothing else in the library imports this package.
"""
