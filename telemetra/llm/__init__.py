"""Operators that turn raw pages and documents into language-model training data.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the landed tables.  Python runs only inside tasks, on Arrow
batches; grouping, joins and ordering are left to Spark.
"""
