"""Propose selectors for page layouts that the selector table covers only partly or not at all.

Successfully extracted texts show which shapes (normalized text patterns) each field takes. When a
page is missing its list, its items or a field, every item (or, without items, every repeated
element) is searched for unextracted texts. Each candidate selector for such a text is evaluated on
all pages of that layout, and the best fit for a missing field is proposed. Each page is parsed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    desc,
    explode,
    forall,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from faresift.functions.text import DIGIT, WHITE_SPACE, stripped_or_null
from faresift.operators.execution import with_columns_once
from faresift.operators.running import number_rows
from faresift.operators.selection import first_row_per_key
from faresift.schema import ITEM_FIELDS, ITEM_TEXT_COLUMNS
from faresift.sources.pages import (
    ITEM,
    LIST,
    Selector,
    extract_page_items,
    read_pages,
    read_selectors,
    scan_pages,
)
from faresift.workspace import materialize

_LAYOUT_KEYS = ["list_step", "item_step"]
_CANDIDATE_KEYS = [*_LAYOUT_KEYS, "selector"]

# Shapes are hashed into this many buckets to bound the size of the broadcast lookup table.
_N_SHAPE_BUCKETS = 2**16
# Sentinel shape for a text that is already extracted into a field.
_TAKEN = -1

# A shape collapses runs of digits and letters, drops whitespace, and keeps only the last
# character of a Chinese name, which distinguishes an airport from an airline.
_SHAPE_REPLACEMENTS = {
    f"{DIGIT}+": "9",
    "[A-Za-z]+": "A",
    f"[{WHITE_SPACE}]+": "",
    "[一-龥](?=[一-龥])": "",
}


def _shape_hash(text: Column) -> Column:
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return crc32(text) % _N_SHAPE_BUCKETS


def _same_shape_fields(field: str) -> list[str]:
    """Return the fields shaped like `field`. Departure and arrival differ only by position."""
    side, _, kind = field.partition("_")
    return (
        [f"depart_{kind}", f"arrive_{kind}"]
        if side in ("depart", "arrive")
        else [field]
    )


def _profile_pages(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return each page's ``items``, ``missing`` fields and outline, with shapes replacing texts."""
    items, outcome = col("items"), col("outcome")
    missing_conditions = {LIST: outcome == "unrecognised", ITEM: outcome != "items"} | {
        field: forall(items[text_col], isnull)
        for field, text_col in zip(ITEM_FIELDS, ITEM_TEXT_COLUMNS)
    }
    missing = array(
        *(when(is_missing, field) for field, is_missing in missing_conditions.items())
    )

    def replace_text_with_shape(element: Column) -> Column:
        text = stripped_or_null(element["text"])
        shape = when(array_contains("read", text), _TAKEN).otherwise(_shape_hash(text))
        return element.withField("shape", shape).dropFields("text")

    scanned = scan_pages(pages.select("page_id", "html"), selectors, with_outline=True)
    parsed = with_columns_once(
        scanned.filter(outcome != "no_result"), items=extract_page_items(selectors)
    )
    extracted_texts = array_distinct(
        concat(*(items[text_col] for text_col in ITEM_TEXT_COLUMNS))
    )
    return with_columns_once(parsed, read=extracted_texts).select(
        "page_id",
        items,
        array_compact(missing).alias("missing"),
        transform("outline", replace_text_with_shape).alias("outline"),
    )


def _field_shapes(items: DataFrame) -> DataFrame:
    """Map each ``shape`` of the extracted texts to the ``fields`` that have it most often.

    Uses a majority vote because a loose fallback selector sometimes extracts a neighbour's text.
    """
    examples = (
        struct(
            lit(_same_shape_fields(field)).alias("fields"), col(text_col).alias("text")
        )
        for field, text_col in zip(ITEM_FIELDS, ITEM_TEXT_COLUMNS)
    )
    return (
        items.select(inline(array(*examples)))
        .filter(col("text").isNotNull())
        .groupBy("fields", "text")
        .count()
        .groupBy("fields", _shape_hash(col("text")).alias("shape"))
        .agg(F.sum("count").alias("count"))
        .groupBy("shape")
        .agg(F.max(struct("count", "fields"))["fields"].alias("fields"))
    )


def _count_candidate_shapes(elements: DataFrame) -> DataFrame:
    """Count texts per candidate selector and ``shape``, and sum their offsets within the item."""
    ancestors = col("ancestors")
    depth = col("depth")
    item_step = col("item.step")
    list_step = get(ancestors, depth + 1)["step"]
    # A selector is anchored at the item, so it cannot affect other layouts, and may include one
    # intermediate ancestor.
    intermediate_steps = array_append(
        F.slice(ancestors["step"], 1, depth), lit(None).cast("string")
    )
    candidate_matches = (
        elements.select("*", posexplode(ancestors).alias("depth", "item"))
        .filter(col("item.may_be_item") & list_step.isNotNull())
        .withColumn("detour", explode(array_distinct(intermediate_steps)))
        .select(
            "page_id",
            "missing",
            "item.element_no",
            list_step.alias("list_step"),
            item_step.alias("item_step"),
            concat_ws(" ", item_step, "detour", "node.step").alias("selector"),
            (col("node.element_no") - col("item.element_no")).alias("offset"),
            "shape",
        )
    )
    return (
        first_row_per_key(
            candidate_matches, ["page_id", "element_no", *_CANDIDATE_KEYS], ["offset"]
        )
        .filter(col("shape").isNotNull())
        .groupBy(*_CANDIDATE_KEYS, "missing", "shape")
        .agg(count("*").alias("n_texts"), F.sum("offset").alias("offset"))
    )


def _select_best_candidates(
    shape_counts: DataFrame, shapes: DataFrame, min_fit: float
) -> DataFrame:
    """Pick the best selector per layout and missing field. ``fit`` is its shape match rate."""
    field = col("field_name")
    n_fitting = col("n_fitting")
    selector = col("selector")
    n_texts = col("n_texts")
    is_departure = field.startswith("depart_")
    is_arrival = field.startswith("arrive_")
    score = (
        when(is_departure, -col("offset"))
        .when(is_arrival, col("offset"))
        .otherwise(2 * n_fitting - n_texts)
    )
    # On ties, departure and arrival fields prefer the longer selector: it stays correct when the
    # other side's text is missing.
    length_order = when(is_departure | is_arrival, -length(selector)).otherwise(
        length(selector)
    )
    candidates = (
        shape_counts.join(broadcast(shapes), "shape", "left")
        .withColumn("field_name", explode("missing"))
        .groupBy(*_CANDIDATE_KEYS, field)
        .agg(
            F.sum(n_texts).alias("n_texts"),
            (F.sum("offset") / F.sum(n_texts)).alias("offset"),
            F.sum(when(array_contains("fields", field), n_texts)).alias("n_fitting"),
        )
        .withColumn("fit", n_fitting / n_texts)
        .filter(col("fit") >= min_fit)
        .withColumn("preference", struct(-score, length_order, selector))
    )
    best = first_row_per_key(candidates, [*_LAYOUT_KEYS, "field_name"], ["preference"])
    # Assign a selector that fits both a departure and an arrival to the field missing more often.
    field_priority = struct(-n_fitting, is_arrival, field)
    return first_row_per_key(
        best.withColumn("claim", field_priority), _CANDIDATE_KEYS, ["claim"]
    )


def _find_page_layouts(elements: DataFrame) -> DataFrame:
    """Return each page's candidate layouts with their item counts."""
    list_step = col("ancestors")[0]["step"]
    item_step = col("node.step")
    return (
        elements.filter("node.may_be_item")
        .groupBy(
            "page_id",
            "missing",
            list_step.alias("list_step"),
            item_step.alias("item_step"),
        )
        .agg(count("*").alias("n_items"))
    )


def _select_result_layouts(layout_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the layouts that rank first for at least one page, with the mean fit of their `rules`.

    Repeated elements count as a result list only if they show a price and a flight number or time.
    """
    field = col("field_name")
    has_fare_fields = bool_or(field == "price") & bool_or(
        field.isin("flight_no", "depart_time")
    )
    layouts = rules.groupBy(*_LAYOUT_KEYS).agg(
        F.round(avg("fit"), 6).alias("layout_fit"),
        F.round(-F.sum("fit"), 6).alias("demerit"),
        has_fare_fields.alias("sells"),
    )
    candidates = layout_pages.join(
        materialize(layouts, "layouts"), _LAYOUT_KEYS
    ).filter(col("sells") | ~array_contains("missing", ITEM))
    best_per_page = first_row_per_key(
        candidates, ["page_id"], ["demerit", *_LAYOUT_KEYS]
    )
    return best_per_page.select(*_LAYOUT_KEYS, "layout_fit").distinct()


def repair_selectors(
    pages: DataFrame, selectors: Sequence[Selector], min_fit: float = 0.7
) -> DataFrame:
    """Propose selector table rows for any number of layouts, to be tried after the existing ones.

    The first three columns can be appended to that table as they are. ``n_chances`` counts the
    layout's items that are missing the field (or its pages, for a list or item selector), and
    ``n_used`` counts those that the proposed selector matches. ``fit`` is at least `min_fit`.
    """
    profiles = materialize(_profile_pages(pages, selectors), "outlines")
    # Shuffle the outlines, since they are far smaller than the candidates generated from them.
    outlines = profiles.filter(size("outline") > 0).repartition("page_id")
    elements = outlines.select("page_id", "missing", inline("outline"))
    shapes = _field_shapes(profiles.select(inline("items")))
    rules = materialize(
        _select_best_candidates(_count_candidate_shapes(elements), shapes, min_fit),
        "rules",
    )
    layout_pages = materialize(_find_page_layouts(elements), "layout-pages")

    field = col("field_name")
    list_step = col("list_step")
    item_selector = concat_ws(" ", *_LAYOUT_KEYS)
    # A bare tag name would also match error pages and misclassify them as empty lists.
    list_selector = when(list_step.rlike(r"\A\w"), item_selector).otherwise(list_step)
    container_selector = when(field == LIST, list_selector).when(
        field == ITEM, item_selector
    )
    n_chances = F.sum(when(field.isin(LIST, ITEM), 1).otherwise(col("n_items")))
    proposals = (
        layout_pages.withColumn("field_name", explode("missing"))
        .groupBy(*_LAYOUT_KEYS, field)
        .agg(n_chances.alias("n_chances"))
        .join(_select_result_layouts(layout_pages, rules), _LAYOUT_KEYS)
        .join(rules, [*_LAYOUT_KEYS, "field_name"], "left")
        .groupBy(field, coalesce("selector", container_selector).alias("selector"))
        .agg(
            F.max(coalesce("fit", "layout_fit")).alias("fit"),
            F.sum("n_chances").alias("n_chances"),
            F.sum(coalesce("n_texts", "n_chances")).alias("n_used"),
        )
        .filter(col("selector").isNotNull())
    )
    max_try_order = max((selector.try_order for selector in selectors), default=0)
    try_order = (max_try_order + col("turn")).cast("int").alias("try_order")
    return number_rows(
        proposals, [desc("fit"), "field_name", "selector"], "turn"
    ).select(field, try_order, "selector", "fit", "n_chances", "n_used")


def learn_selector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose selectors for the layouts that no longer parse, with match statistics for each."""
    return repair_selectors(
        read_pages(spark, data_dir), read_selectors(spark, data_dir)
    )
