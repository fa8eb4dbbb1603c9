"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Other columns are never read, regardless of
  name, and operators that filter or rewrite documents pass them through unchanged.
- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed whole. A task holds a few megabytes of them at a time, or one longer text.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
