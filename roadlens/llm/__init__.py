"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a query function of
``(spark, folder)`` that applies it to the tables ``documents``, ``pages``, ``benchmark``,
``labels`` or ``conversations`` in that folder.  Nothing else in the library depends on
this subpackage.
"""
