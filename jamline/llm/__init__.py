"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless its docstring says otherwise:

- Null text is treated as empty, and texts are never truncated.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- "Earlier" means a smaller ``doc_id``. Null ids sort last, and different texts that share an id are
  distinct documents with a deterministic order.
- Rows with the same id and text are treated as one document, and each of them gets that document's result.
- Other columns never affect a result. When they are passed through, an output column replaces any input column
  with the same name.
- An empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
