"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as a function over DataFrames; ``queries`` applies them to whole
tables under a root folder. Nothing else in the library imports this subpackage."""
