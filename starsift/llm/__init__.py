"""Operators that prepare a text corpus for training a language model.

All operators take ``doc_id`` and ``text`` columns and handle edge cases alike (see ``corpus.deduplicate_by_doc_id``):

- Null text is treated as empty, and long text is never truncated.
- Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import starsift

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(starsift)
