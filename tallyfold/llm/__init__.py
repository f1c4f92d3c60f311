"""Prepare a text corpus for training language models: cleaning, scoring, matching and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
