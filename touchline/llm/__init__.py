"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

The reporting library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
