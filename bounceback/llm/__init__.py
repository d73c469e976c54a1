"""Text preprocessing for LLM training: cleaning, deduplication, tokenization, alignment, packing and sharding.

The operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, each operator

* returns one row per input row, so duplicate rows, duplicate ids and null ids are preserved, and empty input
  produces empty output;
* processes each text without truncation, and treats null text as an empty string;
* passes other input columns through, except that an output column overwrites one with the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
