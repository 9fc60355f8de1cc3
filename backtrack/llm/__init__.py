"""Preparation of training text: quality, duplicates, licences, personal data, mixing, tokens.

Every module holds one operator (a function from DataFrame to DataFrame with its own
parameters) and a thin function ``(spark, folder) -> DataFrame`` that applies it to the
tables of one folder.
"""
