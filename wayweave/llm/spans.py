"""Utilities for merging, replacing and removing text spans."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def replace_spans(text: Column, spans: Column, template: str = "") -> Column:
    """Replace each span in ``text`` with ``template``, a format string that can reference the span's fields.

    Spans are structs with ``start`` and ``end``. Overlapping spans are merged and replaced once, using the
    fields of the first. Texts without spans, including null texts, are returned unchanged.
    """

    def replace(content: str, row_spans: Iterable[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += content[cursor : span["start"]], template.format_map(span)
            cursor = max(cursor, span["end"])
        return "".join(parts) + content[cursor:]

    return edit_texts(text, spans, replace)


def edit_texts(
    text: Column, spans: Column, edit_fn: Callable[[str, list[dict]], str]
) -> Column:
    """Apply ``edit_fn`` to texts that have spans. Other texts are never converted to Python objects."""

    @F.arrow_udf("string")
    def apply_edits(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pc.and_(
            pc.greater(pc.list_value_length(span_lists).fill_null(0), 0),
            texts.is_valid(),
        )
        edited_texts = [
            edit_fn(texts[i].as_py(), span_lists[i].as_py())
            for i in pc.indices_nonzero(has_spans).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, has_spans, pa.array(edited_texts, texts.type)
        )

    return apply_edits(text, spans)
