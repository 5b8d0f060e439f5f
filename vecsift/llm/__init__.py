"""Operators for preparing language-model training data, each a Spark job.

Every module holds one operator with its own interface, the job that applies
it to a folder of input tables, and nothing that the rest of the library
needs.  ``words`` and ``columns`` are small helpers they share.
"""
