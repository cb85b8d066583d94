"""Replace the text spans detected by a scanner with placeholders."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from faresift.llm.frames import column, map_texts, sanitize_text
from faresift.session import register_module_by_value

register_module_by_value(__name__)

# Returns a list of spans with ``kind``, ``start`` and ``end`` for each text.
Scanner = Callable[[pa.Array], pa.Array]


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _mask_texts_or_null(scanner: Scanner, texts: pa.Array) -> pa.Array:
    """Return the masked texts, with null for those that have nothing to mask."""
    texts_with_spans = zip(texts, scanner(texts).to_pylist())
    return pa.array(
        [
            _mask_text(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def mask_spans(docs: DataFrame, scanner: Scanner, text_col: str) -> DataFrame:
    """Replace each span with an uppercase ``<KIND>`` placeholder, merging overlapping spans."""
    masked_text = map_texts(
        sanitize_text(text_col), partial(_mask_texts_or_null, scanner), pa.string()
    )
    return docs.withColumn(
        text_col, coalesce(masked_text, column(text_col).cast("string"))
    )
