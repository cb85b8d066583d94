"""Detect and mask credentials in text, including under nested encodings.

A worklist is seeded with the original text. Each layer is scanned, and anything that can be decoded
from it (percent escapes, Unicode escapes, base64 and compressed data) is enqueued, until no new
layers are found. A match in an inner layer is mapped back to the span of the original text that
encodes it. Each row is processed independently, so no shuffle is needed.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from faresift.llm.arrays import scan_matching
from faresift.llm.decoding import (
    ALL_ESCAPES,
    ENCODED,
    Decoded,
    unescape_fully,
    decode_base64_payloads,
    unescape_once,
)
from faresift.llm.frames import map_texts, sanitize_text, with_expensive_columns
from faresift.llm.masking import Scanner, mask_spans
from faresift.session import register_module_by_value

register_module_by_value(__name__)

# Secret kind -> (pattern, minimum length of the last group, or of the whole match if it has none).
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 18),
    "hex": ("[0-9a-f]{16,}", 16),
}
KINDS = tuple(_RULES)
OVERSIZED = "oversized"
MAX_DECOMPRESSED_BYTES = 2**25
# Escapes can nest once per two characters, so scanning every layer would take quadratic time.
STEPWISE_LAYERS = 16

_PREFILTER_PATTERN = "|".join([*(pattern for pattern, _ in _RULES.values()), ENCODED])
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
    }
)

Span = tuple[str, int, int]
Path = tuple[Decoded, ...]


def _find_plaintext_secrets(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= min_length:
                yield kind, *match.span()


def _to_original_span(path: Path, start: int, end: int) -> tuple[int, int]:
    for step in reversed(path):
        start, end = step.outer_span(start, end)
    return start, end


def _unescape_variants(layer: str, path: Path) -> Iterator[Decoded | None]:
    """Yield `layer` with one level of escapes decoded, with all levels decoded, or both.

    After `STEPWISE_LAYERS` levels, the rest are decoded at once. Full decoding is also tried for
    consecutive backslashes, since they may be one escaped backslash or belong to two layers.
    """
    if path and path[-1].encoding == ALL_ESCAPES:
        return
    at_max_depth = (
        sum(not step.encoding.startswith("base64") for step in path) >= STEPWISE_LAYERS
    )
    if not at_max_depth:
        yield unescape_once(layer)
    if at_max_depth or "\\\\" in layer:
        yield unescape_fully(layer)


def iter_decoded_layers(
    text: str, max_unpacked: int
) -> Iterator[tuple[str | None, Path]]:
    """Yield each layer of `text` with its decoding path, in breadth-first order.

    Layers are deduplicated by content and original span, which prevents cycles.
    """
    worklist, seen, remaining_bytes = deque(), set(), max_unpacked

    def enqueue_if_new(content: str | None, path: Path) -> bool:
        digest = xxhash.xxh3_128_digest((content or "").encode(errors="surrogatepass"))
        dedup_key = digest, _to_original_span(path, 0, len(content or " "))
        if dedup_key in seen:
            return False
        seen.add(dedup_key)
        worklist.append((content, path))
        return True

    enqueue_if_new(text, ())
    while worklist:
        layer, path = worklist.popleft()
        yield layer, path
        if not layer:
            continue
        for step in filter(
            None,
            chain(
                _unescape_variants(layer, path),
                decode_base64_payloads(layer, lambda: remaining_bytes),
            ),
        ):
            is_new = enqueue_if_new(step.text, (*path, step._replace(text=None)))
            if is_new and step.was_compressed:
                remaining_bytes = (
                    0 if step.text is None else remaining_bytes - len(step.text)
                )


def _scan(texts: list[str], max_unpacked: int) -> list[list[tuple]]:
    kind_order, results = [*KINDS, OVERSIZED], []
    for text in texts:
        encodings = {}
        for layer, path in iter_decoded_layers(text, max_unpacked):
            for kind, start, end in (
                [(OVERSIZED, 0, 1)] if layer is None else _find_plaintext_secrets(layer)
            ):
                encoding = ">".join(step.encoding for step in path)
                encodings.setdefault(
                    (kind, *_to_original_span(path, start, end)), encoding
                )
        spans = sorted(
            encodings, key=lambda span: (span[1], kind_order.index(span[0]), span[2])
        )
        results.append([(*span, encodings[span]) for span in spans])
    return results


def _make_scanner(max_unpacked: int) -> Scanner:
    scan = partial(_scan, max_unpacked=max_unpacked)
    return partial(scan_matching, pattern=_PREFILTER_PATTERN, scan=scan, item=_SPAN)


def find_secrets(
    docs: DataFrame, text: str = "text", max_unpacked: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``kind``, ``start``, ``end``, ``encoding`` structs.

    Kinds are ``assign`` (a password, secret, token or API key set to 12 or more characters),
    ``access`` (an ``AKIA`` key id) and ``hex`` (16 or more hex digits). Offsets are in code points
    of the original text, ``end`` is exclusive, and spans are sorted by start and then by kind.
    ``encoding`` lists the encodings around a secret, such as ``url>base64>gzip``, and is empty for
    a plaintext secret.

    Each row is scanned in full and independently, so duplicate rows get identical results and empty
    input gives empty output. Null or empty text has no secrets. An existing ``secrets`` column is
    replaced; all other columns pass through unchanged, including nulls.

    Args:
        max_unpacked: maximum total decompressed bytes per text. Each payload over the limit, such
            as a decompression bomb, is reported as a span of kind ``oversized``.
    """
    spans = map_texts(sanitize_text(text), _make_scanner(max_unpacked), pa.list_(_SPAN))
    return with_expensive_columns(docs, secrets=spans)


def mask_secrets(
    docs: DataFrame, text: str = "text", max_unpacked: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Replace each span from `find_secrets` with a placeholder for its kind, such as ``<ACCESS>``.

    For an encoded secret, the entire encoded span is masked. Overlapping spans are merged. Texts
    without secrets, null texts and all other columns are left unchanged.
    """
    return mask_spans(docs, _make_scanner(max_unpacked), text)
