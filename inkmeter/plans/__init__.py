"""Analyses, organised by domain.

Most consist of a DataFrame transformation and an entry point that takes ``(spark, data_dir, settings)`` and
applies it to the tables in a data directory. Analyses return their result without publishing it.
"""
