"""Extract data from saved result pages using a table of CSS selectors.

Each field has a list of selectors that are tried in order, so supporting a new page layout only
requires new rows in that table. Pages are processed row by row and are never shuffled.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from faresift.functions.text import has_text, stripped_or_null
from faresift.operators.execution import repartition_if_small
from faresift.schema import ITEM_FIELDS
from faresift.session import register_module_by_value
from faresift.sources.markup import (
    make_element_matcher,
    make_page_parser,
    simple_selector,
)
from faresift.sources.tables import read_table

register_module_by_value(__name__)

# Page-level fields. All other fields are item-level text.
LIST, NO_RESULT, ITEM = PAGE_FIELDS = ("list", "no_result", "item")

# Page load outcomes that require a retry.
FAILED_OUTCOMES = ["not_loaded", "unrecognised"]

# Selectors are embedded in the query plan, so their number is capped.
MAX_SELECTORS = 2000

_PAGES_PER_BATCH = 500
_NODE_TYPE = pa.struct(
    {"element_no": pa.int32(), "step": pa.string(), "may_be_item": pa.bool_()}
)
_ELEMENT_TYPE = pa.struct(
    {"node": _NODE_TYPE, "ancestors": pa.list_(_NODE_TYPE), "text": pa.string()}
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_matches": pa.list_(pa.int32()),
        "found": pa.list_(pa.list_(pa.string())),
        "outline": pa.list_(_ELEMENT_TYPE),
    }
)


class Selector(NamedTuple):
    """One row of the selector table."""

    field_name: str
    try_order: int
    selector: str


def load_selectors(table: DataFrame) -> list[Selector]:
    """Collect a selector table into a sorted, deduplicated list."""
    rows = table.select(*Selector._fields).take(MAX_SELECTORS + 1)
    if len(rows) > MAX_SELECTORS:
        raise ValueError(f"a selector table may have at most {MAX_SELECTORS} rows")
    return sorted({Selector(*row) for row in rows})


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``search_pages`` table."""
    return repartition_if_small(read_table(spark, data_dir, "search_pages"), "page_id")


def read_selectors(spark: SparkSession, data_dir: str) -> list[Selector]:
    """Read the ``page_selectors`` table."""
    return load_selectors(read_table(spark, data_dir, "page_selectors"))


def _get_selector_indexes(selectors: Sequence[Selector], field: str) -> list[int]:
    """Return the indexes of a field's selectors in `selectors`, sorted by ``try_order``."""
    indexes = [
        index
        for index, selector in enumerate(selectors)
        if selector.field_name == field
    ]
    return sorted(indexes, key=lambda index: selectors[index].try_order)


def _get_descendant_texts(
    items: list, matches: list, segments: list[str]
) -> list[str | None]:
    """Return the text of each item's first descendant in `matches`, or None if it has none."""
    starts = [start for _, _, start, _ in matches]
    texts = []
    for _, _, item_start, item_end in items:
        i = bisect_right(starts, item_start)
        is_descendant = i < len(starts) and starts[i] < item_end
        texts.append(
            "".join(segments[starts[i] : matches[i][-1]]) if is_descendant else None
        )
    return texts


def _extract_field_texts(
    items: list,
    matches: list[list],
    segments: list[str],
    field_indexes: list[list[int]],
) -> list[list[str | None]]:
    """Extract item texts per selector, skipping a field's fallbacks once one fills every item."""
    texts = [[None] * len(items)] * len(matches)
    for selector_indexes in field_indexes:
        for i in selector_indexes:
            if matches[i]:
                texts[i] = item_texts = _get_descendant_texts(
                    items, matches[i], segments
                )
                if all(item_texts) and not any(map(str.isspace, item_texts)):
                    break
    return texts


def _build_outline(
    elements: list, segments: list[str], items: list, get_step: Callable
) -> list[tuple]:
    """Build outline rows for `items` (or repeated elements, if empty) and their descendants."""
    sibling_counts = Counter(
        (parent, get_step(markup)) for markup, parent, _, _ in elements
    )
    item_starts = {start for _, _, start, _ in items}
    nodes = []
    ancestors = []
    rows = []
    for element_no, (markup, parent, start, end) in enumerate(elements):
        step = get_step(markup)
        may_be_item = (
            start in item_starts if items else sibling_counts[parent, step] > 1
        )
        in_outline = parent >= 0 and (may_be_item or ancestors[parent])
        nodes.append((element_no, step, may_be_item))
        ancestors.append([nodes[parent], *ancestors[parent]] if in_outline else [])
        if in_outline:
            rows.append((nodes[-1], ancestors[-1], "".join(segments[start:end])))
    return rows


def _match_selectors(
    css: list[str],
    indexes: dict[str, list[int]],
    with_outline: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse_page = make_page_parser()
    match_elements = make_element_matcher(css)
    get_step = lru_cache(10_000)(simple_selector)
    text_field_indexes = [
        idxs for field, idxs in indexes.items() if field not in PAGE_FIELDS
    ]

    def match_page(page: bytes | None) -> tuple[list, list, list | None]:
        elements, segments = parse_page((page or b"").decode(errors="replace"))
        matches, outline = match_elements(elements), None
        items = next((matches[i] for i in indexes[ITEM] if matches[i]), [])
        items = items if any(matches[i] for i in indexes[LIST]) else []
        texts = _extract_field_texts(items, matches, segments, text_field_indexes)
        if with_outline and not all(
            any(text and text.strip() for i in indexes[field] for text in texts[i])
            for field in ITEM_FIELDS
        ):
            outline = _build_outline(elements, segments, items, get_step)
        return (
            [len(selector_matches) for selector_matches in matches],
            list(zip(*texts)),
            outline,
        )

    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            results = pa.array(
                [match_page(page.as_py()) for page in pages["html"]], _MATCH_RESULT_TYPE
            )
            yield pages.append_column("located", results).drop_columns("html")


def _coalesce_typed(candidates: Iterator[Column], data_type: str) -> Column:
    return coalesce(*candidates, lit(None).cast(data_type))


def scan_pages(
    pages: DataFrame,
    selectors: Sequence[Selector],
    with_items: bool = True,
    with_outline: bool = False,
) -> DataFrame:
    """Replace the ``html`` column with selector match results. Supports streaming DataFrames.

    Adds ``outcome`` (``items``, ``empty_list``, ``no_result`` or one of `FAILED_OUTCOMES`),
    ``n_items``, and a FIELD_by column for each of `PAGE_FIELDS` with the index in `selectors` of
    the selector that was used. ``found`` holds each item's raw text per selector, as input to
    `extract_page_items`; unneeded fallbacks are skipped. It is empty unless `with_items` is set.

    Args:
        with_outline: add an ``outline`` to pages where at least one field yielded no text. It
            lists candidate item elements and their descendants, each with its ``text``. An
            element's ``node`` holds its number, a simple selector as ``step``, and ``may_be_item``;
            ``ancestors`` holds the nodes from its parent up to the list.
    """
    css = [
        row.selector if with_items or row.field_name in PAGE_FIELDS else ""
        for row in selectors
    ]
    fields = (LIST, ITEM, *ITEM_FIELDS, *(row.field_name for row in selectors))
    indexes = {field: _get_selector_indexes(selectors, field) for field in fields}
    match_batches = partial(
        _match_selectors,
        css,
        indexes if with_items else indexes | {ITEM: []},
        with_outline,
    )
    schema = pages.drop("html").schema.add("is_loaded", "boolean")
    html = col("html")
    matches_df = pages.withColumns(
        {"is_loaded": html.isNotNull() & (html != ""), "html": html.cast("binary")}
    ).mapInArrow(
        match_batches, schema.add("located", from_arrow_type(_MATCH_RESULT_TYPE))
    )

    def get_first_match_index(field: str) -> Column:
        candidates = (
            when(col("n_matches")[i] > 0, i)
            for i in _get_selector_indexes(selectors, field)
        )
        return _coalesce_typed(candidates, "int")

    has_list = col("list_by").isNotNull()
    outcome = (
        when(~col("is_loaded"), "not_loaded")
        .when(col("item_by").isNotNull(), "items")
        .when(has_list, "empty_list")
        .when(col("no_result_by").isNotNull(), "no_result")
        .otherwise("unrecognised")
    )
    return (
        matches_df.select("*", "located.*")
        .withColumn("list_by", get_first_match_index(LIST))
        .withColumns(
            {
                "no_result_by": when(~has_list, get_first_match_index(NO_RESULT)),
                "item_by": when(has_list, get_first_match_index(ITEM)),
            }
        )
        .withColumns(
            {"outcome": outcome, "n_items": zeroifnull(get("n_matches", "item_by"))}
        )
        .drop(
            "is_loaded", "located", "n_matches", *([] if with_outline else ["outline"])
        )
    )


def extract_page_items(selectors: Sequence[Selector]) -> Column:
    """Return a scanned page's items as an array of ``item_no`` and FIELD_text structs.

    Each item field takes its first non-blank text, by ``try_order``.
    """

    def build_item(texts: Column, index: Column) -> Column:
        fields = (
            _coalesce_typed(
                (
                    stripped_or_null(texts[i])
                    for i in _get_selector_indexes(selectors, field)
                ),
                "string",
            ).alias(f"{field}_text")
            for field in ITEM_FIELDS
        )
        return struct((index + 1).alias("item_no"), *fields)

    return transform("found", build_item)


def get_matched_selector_index(
    texts: Column, selectors: Sequence[Selector], field: str
) -> Column:
    """Return the index of the selector that supplies `field` in one ``found`` entry, or null."""
    return _coalesce_typed(
        (when(has_text(texts[i]), i) for i in _get_selector_indexes(selectors, field)),
        "int",
    )


def get_selector_css(index: Column, selectors: Sequence[Selector]) -> Column:
    """Return the CSS of the selector at `index`."""
    return get(lit([row.selector for row in selectors]).cast("array<string>"), index)


def get_failed_pages(scanned_df: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``reason`` for page loads that must be retried."""
    outcome = col("outcome")
    return scanned_df.where(outcome.isin(FAILED_OUTCOMES)).select(
        "page_id", outcome.alias("reason")
    )
