"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, all operators follow these conventions:

* Null text is treated as empty, and texts are never truncated. Malformed UTF-8 is treated as U+FFFD.
* Every input row gets a result, including duplicate rows and rows with a null id.
  Empty input produces an empty result with the usual schema.
* Output columns overwrite input columns of the same name. Other columns pass through unchanged.
"""
