"""vecsift: semantic search over large document tables, built as Spark jobs.

The library turns a raw encyclopedia dump into a numbered document table,
keeps a current table of page vectors, builds an immutable Parquet-resident
IVF index of 8-bit quantised vectors, and answers whole tables of search
requests against it.  Every step is a DataFrame job; Python runs only inside
Arrow batches where dense vector math needs NumPy.

Layout:

- ``sources``: table schemas, ordered scans, sinks and object listings.
- ``functions``: column expressions (text cleaning, vector math).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: end-to-end jobs that read the input tables from a folder.
- ``streaming``: the same jobs over Structured Streaming sources.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
