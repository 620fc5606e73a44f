"""Turn raw pages, documents and dialogues into training data for language models.

Nothing else in the library imports this package.
"""
