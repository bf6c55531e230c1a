"""Text preprocessing for language-model training: extract, filter, deduplicate, tokenize and store.

Operators are DataFrame transformations, and ``jobs`` runs them on a data directory.
Unless documented otherwise, an operator treats null text as an empty string, returns one result
per input row (including duplicates), and overwrites input columns named like its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
