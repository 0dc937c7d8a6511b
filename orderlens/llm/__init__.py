"""Operators that prepare a text corpus for training language models.

Every operator is one module; ``queries`` applies them to a folder of tables."""
