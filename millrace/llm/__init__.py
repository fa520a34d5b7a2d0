"""Operators that turn a raw text corpus into training data: filter, deduplicate, score, search, mix and pack.

Document DataFrames have `doc_id` and `text`, pages have `page_id`, `url` and `html`, and embeddings have `vec_id`
and `embedding`. Extra columns never affect the result. When an operator passes them through, an output column
overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
