"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Documents are rows with `doc_id` (long) and `text`. Unless an operator documents otherwise:

- null text is treated as empty, and null ids are kept and sort last;
- each input row produces one output row, so duplicate rows produce duplicate results;
- empty input produces an empty result with the usual schema;
- extra columns never affect an operator, regardless of their names. Reports omit them, and functions that return
  the documents themselves pass them through.
"""

from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__)
