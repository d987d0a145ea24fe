"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; each has general functions over DataFrames and one job
over the tables of a data folder.
"""
