"""Jobs: each reads a book folder and returns one report or result DataFrame.

Every job function takes ``(spark, root)`` where ``root`` is the folder that
holds the book's tables; it composes operators and leaves planning to Catalyst.
"""
