"""Operators for preparing LLM training data.

The rest of the library never imports this package. See ``README.md`` in this directory for details.
"""
