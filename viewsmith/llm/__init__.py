"""Preparing text for training language models.

Each module is one operator over DataFrames: it takes the rows to work on and
returns a DataFrame, and next to it stands a thin function of ``(spark, folder)``
that runs it over the tables of a folder. Nothing else in the library imports
this package.
"""
