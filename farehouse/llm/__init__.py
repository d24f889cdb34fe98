"""Operators that turn crawled pages and raw documents into training data for language models.

Operators accept and return DataFrames. Those named `with_...` keep every input row and add columns, replacing any
input column of the same name and leaving the rest unchanged. Nothing else in the library imports this package.
"""

from farehouse.shipping import register_module_by_value

register_module_by_value(__name__)
