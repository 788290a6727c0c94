"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and tokenization.

All operators take a DataFrame with a ``text`` column and, where documents are compared, a bigint ``doc_id``.
Null text is treated as an empty string, and texts are always processed in full.

Code that runs inside tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
