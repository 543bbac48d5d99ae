"""Operators that preprocess a text corpus for LLM training. The rest of the library does not depend on them."""

from pyspark import cloudpickle

import inkmeter

# Pickle this package by value so that executors need NumPy and PyArrow installed, but not inkmeter itself.
cloudpickle.register_pickle_by_value(inkmeter)
