"""Prepare LLM training data from a web crawl: filter, deduplicate, decontaminate, tokenize and pack.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Texts are never truncated. Each text must fit in a single task's memory.
* Ids may be null or duplicated. Rows are identified by a composite key of id and text, exposed in reports as ``key``.
* Per-language operators read ``lang``; if the column is missing, it is treated as null for every row.
* Other columns are never read, regardless of their names. Operators that return input rows pass them through,
  except that a column added by the operator overwrites an input column of the same name.
"""
