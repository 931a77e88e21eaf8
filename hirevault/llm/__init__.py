"""Text corpus preprocessing for language-model training.

Nothing else in the library depends on this package. Its operators share these conventions:

* A document is identified by ``doc_id`` and ``text``. Rows that match on both are one document.
* Null text is treated as an empty string unless an operator documents otherwise.
* Operators that return input rows preserve all other columns, regardless of name. An input column
  with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
