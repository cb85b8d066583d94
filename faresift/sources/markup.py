"""HTML parsing and CSS selector matching for a single saved page.

Matching nested tags requires a stack, which Spark expressions lack, so this is the only extraction
step that runs in Python. It only locates elements and their text. Fallbacks, cleaning and page
classification are implemented as column expressions.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache
from html import unescape

from faresift.session import register_module_by_value

register_module_by_value(__name__)

# HTML void elements, plus script and style, whose content is not page text.
_CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)
# Stop at an unquoted "<" so that scanning an unterminated tag is bounded by its own length.
_TAG_TAIL_PATTERN = '[^<>"]*(?:"[^"]*"[^<>"]*)*>'
_MARKUP_RE = re.compile(
    r"(<(?:!--.*?(?:-->|\Z)"
    rf"|script(?![\w-]){_TAG_TAIL_PATTERN}.*?(?:</script\s*>|\Z)"
    rf"|style(?![\w-]){_TAG_TAIL_PATTERN}.*?(?:</style\s*>|\Z)"
    rf"|/?[a-z]{_TAG_TAIL_PATTERN}|[!?][^<>]*>))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_TAG_RE = re.compile(rf'<(/?)([a-zA-Z][^\s/>"]*)({_TAG_TAIL_PATTERN})')
_ATTRIBUTE_RE = re.compile(r'([^\s=/>"]+)(?:\s*=\s*"([^"]*)")?')
_CLASS_NAME_RE = re.compile(r"\S+", re.ASCII)

_CONDITION_PATTERN = r'\.([\w-]+)|\[([\w-]+)(\*?=)"([^"]*)"\]'
_SELECTOR_STEP_PATTERN = rf"(?=[^ ])([a-zA-Z][\w-]*)?((?:{_CONDITION_PATTERN})*)"
_TAG_CACHE_SIZE = 50_000

# An element is [start tag, parent index or -1, text segment start, text segment end (exclusive)].
Element = list
_PARENT, _END = 1, 3


def _parse_start_tag(markup: str) -> tuple[str, dict[str, str]]:
    """Return the name and attributes of a start tag."""
    _, name, tail = _TAG_RE.match(markup).groups()
    pairs = reversed(_ATTRIBUTE_RE.findall(tail))
    return name.lower(), {key.lower(): _decode_entities(value) for key, value in pairs}


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return text


def _classify_markup(markup: str) -> tuple[str | None, bool, bool]:
    """Return ``(name, is_end_tag, needs_end_tag)``. The name is None for non-tag markup."""
    tag = _TAG_RE.match(markup)
    if not tag:
        return None, False, False
    name = tag[2].lower()
    return name, bool(tag[1]), name not in _CHILDLESS_TAGS and not markup.endswith("/>")


def make_page_parser() -> Callable[[str], tuple[list[Element], list[str]]]:
    """Build a parser that returns a page's elements, in document order, and its text segments."""
    classify = lru_cache(_TAG_CACHE_SIZE)(_classify_markup)

    def parse_page(page: str) -> tuple[list[Element], list[str]]:
        tokens = _MARKUP_RE.split(page)
        segments = [
            _decode_entities(text) if "&" in text else text for text in tokens[::2]
        ]
        elements = []
        tag_stack = []
        open_counts = defaultdict(int)
        parent, page_end = -1, len(segments)
        for position, markup in enumerate(tokens[1::2], 1):
            name, is_end_tag, needs_end_tag = classify(markup)
            if is_end_tag:
                while open_counts[name]:
                    closed_tag = tag_stack.pop()
                    element = elements[parent]
                    open_counts[closed_tag] -= 1
                    element[_END], parent = position, element[_PARENT]
                    if closed_tag == name:
                        break
            elif needs_end_tag:
                elements.append([markup, parent, position, page_end])
                tag_stack.append(name)
                open_counts[name] += 1
                parent = len(elements) - 1
            elif name:
                elements.append([markup, parent, position, position])
                if name == "br":
                    segments[position] = "\n" + segments[position]
        return elements, segments

    return parse_page


def _parse_selector(selector: str) -> list[tuple[str, list]]:
    """Return (tag name, conditions) steps from ancestor to target, or [] if unsupported."""
    if not re.fullmatch(
        f" *{_SELECTOR_STEP_PATTERN}(?: +{_SELECTOR_STEP_PATTERN})* *", selector
    ):
        return []
    return [
        (step[0].lower(), re.findall(_CONDITION_PATTERN, step[1]))
        for step in re.findall(_SELECTOR_STEP_PATTERN, selector)
    ]


def _holds(condition: tuple[str, str, str, str], attributes: dict[str, str]) -> bool:
    class_name, attribute, operator, value = condition
    if class_name:
        return class_name in _CLASS_NAME_RE.findall(attributes.get("class", ""))
    if operator == "=":
        return attributes.get(attribute.lower()) == value
    return bool(value) and value in attributes.get(attribute.lower(), "")


def make_element_matcher(
    selectors: Sequence[str],
) -> Callable[[list[Element]], list[list[Element]]]:
    """Build a matcher that takes a page's elements and returns the matches for each selector.

    Supports CSS tag names, ``.class``, ``[a="v"]`` and ``[a*="v"]``, combined into compound or
    descendant selectors. Unsupported selectors match nothing. Each element inherits its parent's
    match state: the set of (selector index, steps matched) pairs satisfied by its ancestors.
    """
    chains = [_parse_selector(selector) for selector in selectors]
    initial_state = frozenset((index, 0) for index, chain in enumerate(chains) if chain)
    all_conditions = (
        cond for chain in chains for _, conditions in chain for cond in conditions
    )
    referenced_attrs = {
        attribute.lower() or "class" for _, attribute, _, _ in all_conditions
    }

    @lru_cache(_TAG_CACHE_SIZE)
    def advance_state(state: frozenset, markup: str) -> tuple[frozenset, list[int]]:
        # Tags that differ only in unreferenced attributes (e.g. href, id) share a cached result.
        name, attributes = _parse_start_tag(markup)
        attr_pairs = tuple(
            pair for pair in attributes.items() if pair[0] in referenced_attrs
        )
        return match_steps(state, name, attr_pairs)

    @lru_cache(_TAG_CACHE_SIZE)
    def match_steps(
        state: frozenset, name: str, attr_pairs: tuple
    ) -> tuple[frozenset, list[int]]:
        attributes = dict(attr_pairs)
        partial_matches = set()
        matched_indexes = []
        for index, n_matched in state:
            tag, conditions = chains[index][n_matched]
            if tag in ("", name) and all(
                _holds(cond, attributes) for cond in conditions
            ):
                if n_matched + 1 == len(chains[index]):
                    matched_indexes.append(index)
                else:
                    partial_matches.add((index, n_matched + 1))
        return (
            state if partial_matches <= state else state | partial_matches
        ), matched_indexes

    def match_elements(elements: list[Element]) -> list[list[Element]]:
        matches, states = [[] for _ in chains], []
        for element in elements:
            markup, parent, _, _ = element
            state, matched_indexes = advance_state(
                states[parent] if parent >= 0 else initial_state, markup
            )
            states.append(state)
            for index in matched_indexes:
                matches[index].append(element)
        return matches

    return match_elements


def simple_selector(markup: str) -> str:
    """Build a one-step selector for a start tag, preferring class, data attribute, then name."""
    name, attributes = _parse_start_tag(markup)
    class_selectors = sorted(
        f".{class_name}"
        for class_name in _CLASS_NAME_RE.findall(attributes.get("class", ""))
    )
    data_selectors = sorted(
        f'[{key}="{value}"]'
        for key, value in attributes.items()
        if key.startswith("data-") and re.fullmatch("[A-Za-z_-]+", value)
    )
    supported = (
        css
        for css in class_selectors or data_selectors
        if re.fullmatch(_CONDITION_PATTERN, css)
    )
    return max(supported, key=len, default=name)
