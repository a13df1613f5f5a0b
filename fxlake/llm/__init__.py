"""Preparing text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""
