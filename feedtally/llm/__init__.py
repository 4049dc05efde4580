"""Operators that prepare a document corpus for language model training.

Documents have an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- malformed UTF-8 is replaced with U+FFFD;
- duplicate rows are each processed, and an empty input produces an empty result;
- other columns pass through, unless an output column of the same name overwrites them.

Nothing else in the library depends on this package.
"""
