"""Operators for preparing language-model training data on Spark.

Each module holds one operator on DataFrames and the job that applies it to the tables of a
folder. The operators are independent of the climate jobs of this package.
"""
