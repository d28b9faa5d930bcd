"""Text corpus preprocessing for language model training.

Each operator has its own module and works on any DataFrame with the columns it documents.
``jobs`` applies the operators to an input folder. Nothing else in the library depends on this package.
"""
