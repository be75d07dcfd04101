"""Preparation of large text collections: filtering, de-duplication, mixing and
sharding of documents, near-duplicate vectors, URL lists and secret scans.

Each module holds one operator with a DataFrame interface; ``queries`` applies
the operators to the tables of a folder. Nothing else in the library imports
this package.
"""
