"""Detect and mask personally identifiable information (PII).

Regex rules detect well-formed email addresses, IP addresses, card numbers and international phone
numbers. A semi-Markov CRF covers what the rules miss: obfuscated and local forms of those, account
numbers, national IDs, dates of birth, street addresses and names introduced by a cue. Each of these
contains or follows an anchor, such as a digit or a title, so the CRF tags only the text around
anchors and treats the rest as non-entity text. A tagger trained on unanchored entities tags the
full text. Rows are processed independently, so no shuffle is needed.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from faresift.llm.arrays import scan_matching
from faresift.llm.frames import map_texts, sanitize_text, with_expensive_columns
from faresift.llm.masking import mask_spans
from faresift.llm.pii_examples import generate_synthetic_examples
from faresift.llm.semi_crf import SemiCrf, Span
from faresift.session import register_module_by_value

register_module_by_value(__name__)

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matching only from the first digit of a run gives the same results in linear time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Listed explicitly because the anchor pattern also runs on RE2, where "\s" is ASCII-only.
_WHITE_SPACE = (
    "[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_ANCHOR = re.compile(
    r"(?i)[0-9]+|@|[(\[]at[)\]]|(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor)\b"
    rf"|name(?:{_WHITE_SPACE}*:|{_WHITE_SPACE}+is)"
)
_WHITE_SPACE_RUN = re.compile(r"\s\s+")
# Treats all non-whitespace as anchors. The length cap keeps core regions bounded.
_CATCH_ALL_ANCHOR = re.compile(r"\S{1,32}")
_CONTEXT_CHARS = 48
_MAX_CORE_CHARS = 1024
_REGIONS_PER_CALL = 512

_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)


@dataclass
class Tagger(SemiCrf):
    """A CRF tagger for PII.

    Attributes:
        everywhere: whether to tag the full text, not just regions near anchors. Much slower.
    """

    everywhere: bool = False

    @property
    def anchor(self) -> re.Pattern:
        """The pattern that selects which regions of a text are tagged."""
        return _CATCH_ALL_ANCHOR if self.everywhere else _ANCHOR


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _find_rule_spans(text: str) -> Iterator[Span]:
    # Match emails from the "@" and extend left to avoid backtracking on long words.
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = match.end() if start < match.start() else match.start()
        if start < match.start():
            yield "email", start, match.end()
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _collapse_whitespace(text: str) -> str:
    """Collapse each whitespace run to a single character that the CRF treats as equivalent."""
    return _WHITE_SPACE_RUN.sub(lambda match: "\n" if "\n" in match[0] else " ", text)


def _original_offsets(text: str) -> np.ndarray:
    """Map each character of the whitespace-collapsed text to its offset in `text`."""
    keep_mask = np.ones(len(text), bool)
    for match in _WHITE_SPACE_RUN.finditer(text):
        keep_mask[match.start() + 1 : match.end()] = False
    return np.flatnonzero(keep_mask)


def _find_core_regions(text: str, anchor: re.Pattern) -> Iterator[tuple[int, int]]:
    """Merge nearby anchors into core regions that cover every anchor, splitting long regions."""
    start = end = None
    for match in anchor.finditer(text):
        if end is not None and (
            match.start() - end > _CONTEXT_CHARS or end - start > _MAX_CORE_CHARS
        ):
            yield start, end
            start = None
        start = match.start() if start is None else start
        end = match.end()
    if end is not None:
        yield start, end


def _belongs_to_core(core_start: int, core_end: int, start: int, end: int) -> bool:
    """Check if an entity overlaps or directly follows a core region in collapsed text."""
    return end > core_start and start <= core_end + len(" . ")


def _is_anchored(text: str, start: int, end: int) -> bool:
    """Check if the whole entity can be detected by tagging only the text around anchors."""
    start, end = (len(_collapse_whitespace(text[:pos])) for pos in (start, end))
    return any(
        _belongs_to_core(low, high, start, end)
        and low - _CONTEXT_CHARS <= start
        and end <= high + _CONTEXT_CHARS
        for low, high in _find_core_regions(_collapse_whitespace(text), _ANCHOR)
    )


def _predict_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[int, Span]]:
    """Tag each core region with context on both sides and yield (row index, span) per entity.

    Entities outside the core region are skipped because the context window may have truncated
    them. They are detected from a neighbouring region instead.
    """
    regions = (
        (row, max(start - _CONTEXT_CHARS, 0), start, end)
        for row, text in enumerate(texts)
        for start, end in _find_core_regions(text, tagger.anchor)
    )
    while batch := list(islice(regions, _REGIONS_PER_CALL)):
        tagged = tagger.tag(
            [texts[row][offset : end + _CONTEXT_CHARS] for row, offset, _, end in batch]
        )
        for (row, offset, core_start, core_end), spans in zip(batch, tagged):
            for kind, start, end in spans:
                if _belongs_to_core(core_start, core_end, offset + start, offset + end):
                    yield row, (kind, offset + start, offset + end)


def _scan(tagger: Tagger, texts: list[str]) -> list[list[tuple]]:
    row_spans = [[(*span, True) for span in _find_rule_spans(text)] for text in texts]
    coverage_masks = [bytearray(len(text)) for text in texts]
    for mask, spans in zip(coverage_masks, row_spans):
        for _, start, end, _ in spans:
            mask[start:end] = b"\1" * (end - start)
    # Collapse whitespace so long runs cannot push an entity or its cue out of the context window.
    tagged = _predict_spans([_collapse_whitespace(text) for text in texts], tagger)
    for row, entities in groupby(tagged, key=lambda entity: entity[0]):
        offsets = _original_offsets(texts[row])
        for _, (kind, start, end) in entities:
            start = int(offsets[start])
            end = int(offsets[end - 1]) + 1
            if 0 in coverage_masks[row][start:end]:
                coverage_masks[row][start:end] = b"\1" * (end - start)
                row_spans[row].append((kind, start, end, False))
    order = [*RULE_KINDS, *tagger.kinds]
    return [
        sorted(spans, key=lambda span: (order.index(span[0]), *span[1:]))
        for spans in row_spans
    ]


def _find_spans(tagger: Tagger, texts: pa.Array) -> pa.Array:
    return scan_matching(texts, tagger.anchor.pattern, partial(_scan, tagger), _SPAN)


def fit_tagger(labelled: DataFrame | None = None, max_rows: int = 5000) -> Tagger:
    """Train the CRF on built-in synthetic sentences and optional labelled examples.

    If any training entity has no anchor, such as a bare name, ``everywhere`` is enabled.

    Args:
        labelled: sentences as ``text``, with ``spans`` of ``kind``, ``start`` and ``end``.
            May introduce new entity kinds. Rows and spans containing nulls are skipped.
        max_rows: maximum number of rows to sample from `labelled`, selected by hash.
    """
    examples = generate_synthetic_examples()
    if labelled is not None:
        sample = (
            labelled.select("text", "spans").dropna().orderBy(xxhash64("text", "spans"))
        )
        for text, spans in sample.take(max_rows):
            entities = (
                (span["kind"], span["start"], span["end"])
                for span in filter(None, spans)
            )
            examples.append(
                (text, [entity for entity in entities if None not in entity])
            )
    anchored = (
        _is_anchored(text, *span[1:]) for text, spans in examples for span in spans
    )
    return replace(Tagger.fit(examples), everywhere=not all(anchored))


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add ``personal_data``, an array of spans with ``kind``, ``start``, ``end`` and ``by_rule``.

    All rule-based spans are kept, and CRF spans are added unless already fully covered. Offsets are
    in code points with an exclusive end. Spans are sorted by kind (`RULE_KINDS` first, then by
    name) and then by start.

    Each row is scanned in full and independently, so duplicate rows get identical results and empty
    input produces no rows. Null or empty text has no spans. An existing ``personal_data`` column is
    overwritten; all other columns pass through unchanged, including nulls.
    """
    spans = map_texts(
        sanitize_text(text), partial(_find_spans, tagger), pa.list_(_SPAN)
    )
    return with_expensive_columns(docs, personal_data=spans)


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged. Null text, text without PII and all other columns are unchanged.
    """
    return mask_spans(docs, partial(_find_spans, tagger), text)
