"""Preparation of training text: deduplication, filtering, tokenising and sharding.

Every module holds one operator that takes and returns DataFrames. ``jobs``
applies them to a folder of tables.
"""
