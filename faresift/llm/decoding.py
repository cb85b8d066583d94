"""Decode one layer of text encoding while tracking each character's source offset."""

import base64
import bz2
import gzip
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import zstandard

from faresift.session import register_module_by_value

register_module_by_value(__name__)

# Full-width ASCII variants, followed by zero-width characters.
_OBFUSCATED_CHARS = "[！-～\u200b-\u200d\u2060\ufeff]"
# A repeatedly escaped escape character is decoded in one step.
_PERCENT = re.compile(
    r"%(?:25)+|%[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|%[0-9a-fA-F]{2}"
)
_ESCAPE = re.compile(
    r"\\(?:u[0-9a-fA-F]{4}|U000[0-9a-fA-F]{5}|x[0-9a-fA-F]{2}|[\\/\"'nr])"
    rf"|&(?:amp;)+|&(?:#[0-9]{{1,7}}|#[xX][0-9a-fA-F]{{1,6}}|quot|apos|equals|colon);|{_OBFUSCATED_CHARS}"
)
# Matches a trailing, complete percent-encoded character or other escape, except a double backslash.
_TRAILING_ESCAPE = re.compile(
    r"(?:(?i:%[0-7][0-9a-f]|%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](?:%[89ab][0-9a-f]){2}"
    rf"|%f[0-9a-f](?:%[89ab][0-9a-f]){{3}})|(?!\\\\)(?:{_ESCAPE.pattern}))\Z"
)
_MAX_ESCAPE_LENGTH = len("%F0%9F%98%80")
_ESCAPE_START = re.compile(rf"[%\\&]|{_OBFUSCATED_CHARS}")
ALL_ESCAPES = "escapes"
# 22 characters encode 16 bytes, the shortest secret. Lines wrap at 64 or 76 characters.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(rf"{_BASE64_CHAR}{{22,}}={{0,2}}")
_WRAPPED_BASE64 = re.compile(
    rf"(?<!{_BASE64_CHAR})(?:{_BASE64_CHAR}{{64}}(?:{_BASE64_CHAR}{{12}})?\r?\n)+"
    rf"{_BASE64_CHAR}+={{0,2}}"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
_READABLE = re.compile(rb"[\x20-\x7e]{16}|\xef[\xbc\xbd]|\xe2\x80")

# Matches every text that has a decodable layer.
ENCODED = "|".join([_PERCENT.pattern, _ESCAPE.pattern, _BASE64.pattern])

_READ_BYTES = 2**12
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)


class Edit(NamedTuple):
    """Maps the decoded span ``start`` to ``end`` to its span in the outer (encoded) text."""

    start: int
    end: int
    outer_start: int
    outer_end: int


class Decoded(NamedTuple):
    """The result of decoding one `encoding`. `text` is None if it decompresses past the limit."""

    encoding: str
    text: str | None
    edits: list[Edit]

    @property
    def was_compressed(self) -> bool:
        """Whether `text` was decompressed, and so may be longer than its source."""
        return self.encoding.startswith("base64>")

    def outer_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest span of the outer text that covers the given decoded span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit.start)
        edit = self.edits[index - 1] if index else Edit(0, 0, 0, 0)
        if position < edit.end:
            return edit.outer_start, edit.outer_end
        position += edit.outer_end - edit.end
        return position, position + 1


def _unquote(escape: str) -> str:
    return "%" if escape.startswith("%25") else unquote(escape)


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return "&" if escape.startswith("&amp;") else html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) > 2:
        return chr(int(escape[2:], 16))
    return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])


def _decode_matches(
    text: str, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Decoded | None:
    edits = []

    def replace_match(match: re.Match) -> str:
        replacement = decode(match[0])
        start = match.start() + (edits[-1].end - edits[-1].outer_end if edits else 0)
        edits.append(Edit(start, start + len(replacement), *match.span()))
        return replacement

    decoded = pattern.sub(replace_match, text)
    return Decoded(encoding, decoded, edits) if edits else None


def unescape_once(text: str) -> Decoded | None:
    """Decode percent escapes, or else Unicode escapes. Return None if `text` has neither."""
    unquoted = _decode_matches(text, "url", _PERCENT, _unquote)
    return unquoted or _decode_matches(text, "unicode", _ESCAPE, _unescape)


def unescape_fully(text: str) -> Decoded | None:
    """Decode all percent and Unicode escapes in `text`, including nested ones, in one pass.

    An escape is decoded as soon as its last character is read, and the result may immediately
    complete an enclosing escape, so the running time is linear at any nesting depth. A double
    backslash starts two escapes here, which makes the order of the layers irrelevant.
    """
    chars, edits, position, tail = [], [], 0, ""
    decoded = Decoded(ALL_ESCAPES, None, edits)
    while position < len(text):
        chunk_end = position + 1
        if not _ESCAPE_START.search(tail):
            chunk_end = (
                next_escape.end()
                if (next_escape := _ESCAPE_START.search(text, position))
                else len(text)
            )
        chars += text[position:chunk_end]
        position = chunk_end
        while match := _TRAILING_ESCAPE.search(
            tail := "".join(chars[-_MAX_ESCAPE_LENGTH:])
        ):
            escape = match[0]
            start = len(chars) - len(match[0])
            outer_start, _ = decoded.outer_span(start, len(chars))
            while edits and edits[-1].end > start:
                edits.pop()
            chars[start:] = unquote(escape) if escape[0] == "%" else _unescape(escape)
            edits.append(Edit(start, len(chars), outer_start, position))
    return decoded._replace(text="".join(chars)) if edits else None


def _zlib_reader(data: bytes) -> Callable[[int], bytes]:
    inflater = zlib.decompressobj()
    source = io.BytesIO(data)
    return lambda size: inflater.decompress(
        inflater.unconsumed_tail or source.read(size), size
    )


def _detect_compression(data: bytes) -> tuple[str, Callable[[int], bytes]] | None:
    """Detect the compression format by magic number and return its name and a read function."""
    if data.startswith(b"\x1f\x8b"):
        return "gzip", gzip.open(io.BytesIO(data)).read1
    if data.startswith((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")):
        return "zlib", _zlib_reader(data)
    if data.startswith(b"BZh"):
        return "bzip2", bz2.open(io.BytesIO(data)).read1
    if data.startswith(b"\xfd7zXZ\x00"):
        return "xz", lzma.open(io.BytesIO(data)).read1
    if data.startswith(b"\x28\xb5\x2f\xfd"):
        return "zstd", zstandard.ZstdDecompressor().stream_reader(data).read1
    return None


def _decompress(data: bytes, max_bytes: int) -> tuple[list[str], bytes | None]:
    """Decompress nested layers as far as `data` is intact, returning the formats and content."""
    formats, seen = [], set()
    while data not in seen and (compression := _detect_compression(data)):
        seen.add(data)
        name, read = compression
        content = bytearray()
        try:
            while len(content) <= max_bytes and (chunk := read(_READ_BYTES)):
                content += chunk
        except _DECOMPRESSION_ERRORS:
            if not content:
                break
        formats.append(name)
        max_bytes -= len(content)
        if max_bytes < 0:
            return formats, None
        data = bytes(content)
    return formats, data


def decode_base64_payloads(
    text: str, get_max_bytes: Callable[[], int]
) -> Iterator[Decoded]:
    """Decode the base64 runs in `text`, decompressing each to at most ``get_max_bytes()`` bytes.

    Each run is tried at all four alignments, since it may be prefixed by a path or a word.
    """
    for match in (*_BASE64.finditer(text), *_WRAPPED_BASE64.finditer(text)):
        encoded = match[0].translate(_TO_STANDARD_BASE64)
        for candidate in (encoded[offset:] for offset in range(4)):
            trimmed = candidate[:-1] if len(candidate) % 4 == 1 else candidate
            formats, data = _decompress(
                base64.b64decode(trimmed + "=="), get_max_bytes()
            )
            encoding = ">".join(["base64", *formats])
            if data is None:
                yield Decoded(encoding, None, [Edit(0, 1, *match.span())])
            elif _READABLE.search(data := data.replace(b"\0", b"")):
                # Dropping null bytes also makes UTF-16-encoded ASCII readable.
                decoded_text = data.decode(errors="replace")
                yield Decoded(
                    encoding, decoded_text, [Edit(0, len(decoded_text), *match.span())]
                )
