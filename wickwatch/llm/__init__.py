"""Operators that turn a raw corpus into training data for language models.

Each module defines one DataFrame operator, and `jobs` applies them to stored tables. The rest of the package does
not depend on this subpackage.
"""
