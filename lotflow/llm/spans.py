"""Utilities for annotating and masking sensitive text spans."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lotflow.llm.batches import make_row_udf
from lotflow.llm.corpus import sanitised_text, with_struct_fields, replace_text


class Span(NamedTuple):
    """A span in zero-based code point offsets, with `end` exclusive. Base spans are reported regardless of score."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


SpanFinder = Callable[[str], list[Span]]

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, is_base: boolean>>"
)


def sort_and_prune_spans(spans: Iterable[Span]) -> list[Span]:
    """Stable-sort spans by start offset and drop non-base spans contained in an earlier span."""
    sorted_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.is_base or span.end > max_end:
            sorted_spans.append(span)
            max_end = max(max_end, span.end)
    return sorted_spans


def with_spans(docs: DataFrame, output_col: str, find_spans: SpanFinder) -> DataFrame:
    return with_struct_fields(
        docs,
        struct(
            make_row_udf(find_spans, _SPANS_SCHEMA)(sanitised_text()).alias(output_col)
        ),
    )


def mask_spans(docs: DataFrame, find_spans: SpanFinder) -> DataFrame:
    """Replace each span with a placeholder for its kind, e.g. `[EMAIL]`. Overlapping spans are merged."""

    def mask_text(text: str) -> str | None:
        parts, max_end = [], 0
        for span in find_spans(text):
            if span.start >= max_end:
                parts += text[max_end : span.start], f"[{span.kind.upper()}]"
            max_end = max(max_end, span.end)
        return "".join(parts) + text[max_end:] if parts else None

    return replace_text(docs, make_row_udf(mask_text, "string")(sanitised_text()))
