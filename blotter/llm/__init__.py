"""Jobs that prepare text corpora for training language models.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text``)
and a thin query over a folder of tables. Nothing else in the library imports
this subpackage.
"""
