"""Text corpus preparation for language model training: filtering, deduplication, mixing and chat formatting.

Documents are rows with a bigint `doc_id` and a string `text`. All document operators follow these conventions:

* They return the input rows with output columns added. An existing column with the same name is replaced, and all
  other columns pass through unchanged, regardless of their names.
* Null and empty texts both have zero words. Texts are never truncated.
* An empty input DataFrame produces an empty output DataFrame.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
