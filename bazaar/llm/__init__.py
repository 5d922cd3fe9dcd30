"""Preparing a training corpus: operators over a table of documents.

Each module holds one operator with its own interface; :mod:`bazaar.llm.jobs`
applies them to a folder of tables. Nothing outside this package needs it.
"""
