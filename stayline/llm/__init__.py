"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator, and `jobs` applies them to a directory of corpus tables.
Nothing else in the library depends on this package.
"""

from stayline.session import register_module_by_value

register_module_by_value(__name__)
