"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a source folder. Nothing else in the library imports this
package.
"""
