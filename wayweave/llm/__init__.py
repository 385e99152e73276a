"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text``, or of pages with
``page_id``, ``url`` and ``html``. Unless an operator documents otherwise:

* It returns one row per input row, with its output columns added. An input column with the same
  name as an output column is overwritten; all others pass through.
* Null text is treated as empty, and an empty input produces an empty result.
* A *document* is identified by its (id, text) pair. Rows that duplicate both get the same result, and
  rows that share only an id are different documents. Null ids sort first.
* Texts are processed whole. Each text must fit in a task's memory, but no group of texts has to.
* Text offsets are 0-based code point positions, and end offsets are exclusive.

Nothing else in the library imports this package.
"""
