"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of raw tables. Nothing outside this subpackage
imports it.
"""
