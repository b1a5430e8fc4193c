"""Operators that prepare a text corpus for training language models.

Documents are rows with a 64-bit ``doc_id`` and a ``text``. Unless documented otherwise:

- all input rows and columns are preserved, and output columns overwrite any of the same name;
- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and null ids sort last where order matters;
- empty input produces an empty result.
"""

from starmill.operators.arrays import register_pickle_by_value

register_pickle_by_value(__name__)
