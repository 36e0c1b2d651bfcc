"""Operators that prepare language-model training data from document tables.

Each module holds one operator with a general interface, and the job that
applies it to the tables of a data folder.
"""
