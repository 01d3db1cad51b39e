"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the ``documents``, ``pages`` and ``embeddings`` tables of a
data folder.  Spark partitions, shuffles and stores the rows; inside a task the
text work is done on whole Arrow batches with numpy.
"""
