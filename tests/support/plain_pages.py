"""Plain Python reference implementation of page extraction, using the stdlib HTML parser."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from faresift.schema import ITEM_FIELDS
from tests.support.compare import read_table_rows

_VOID_TAGS = {"br", "img", "input", "meta", "link", "hr"}


@dataclass(eq=False)
class Node:
    """An HTML element whose content is a list of text nodes and child elements."""

    tag: str
    attributes: dict
    parent: "Node | None"
    content: list = field(default_factory=list)

    def below(self):
        for child in self.content:
            if isinstance(child, Node):
                yield child
                yield from child.below()

    def text(self):
        if self.tag in ("script", "style", "br"):
            return "\n" if self.tag == "br" else ""
        return "".join(
            part if isinstance(part, str) else part.text() for part in self.content
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.current)
        self.current.content.append(node)
        if tag not in _VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        self.current = self.current.parent

    def handle_data(self, data):
        self.current.content.append(data)


def _matches_step(node, step):
    for part in re.findall(r"\[[^]]*\]|\.?[\w-]+|.", step):
        if match := re.fullmatch(r'\[([\w-]+)(\*?)="(.*)"\]', part):
            value = node.attributes.get(match[1])
            is_match = (
                value == match[3]
                if not match[2]
                else match[3] and match[3] in (value or "")
            )
        elif part.startswith("."):
            is_match = part[1:] in node.attributes.get("class", "").split()
        else:
            is_match = node.tag == part
        if not is_match:
            return False
    return True


def select(scope, selector):
    """Return the descendants of `scope` that match `selector`, in document order."""
    *ancestor_steps, target_step = re.findall(r"(?:\[[^]]*\]|\S)+", selector)
    matches = []
    for node in scope.below():
        if _matches_step(node, target_step):
            remaining_steps = list(ancestor_steps)
            ancestor = node.parent
            while remaining_steps and ancestor:
                if _matches_step(ancestor, remaining_steps[-1]):
                    remaining_steps.pop()
                ancestor = ancestor.parent
            if not remaining_steps:
                matches.append(node)
    return matches


def read_page(html, rules):
    """Parse a page into its outcome, item texts and (field, matched rule or None) cases."""
    builder = _TreeBuilder()
    builder.feed(html or "")

    def find_matching_rule(name):
        return next(
            (rule for rule in rules[name] if select(builder.root, rule["selector"])),
            None,
        )

    list_rule = find_matching_rule("list")
    content_field = "item" if list_rule else "no_result"
    content_rule = find_matching_rule(content_field)
    cases = [("list", list_rule), (content_field, content_rule)]
    items = []
    if list_rule and content_rule:
        for item_no, node in enumerate(
            select(builder.root, content_rule["selector"]), 1
        ):
            texts = {}
            for name in set(rules) - {"list", "no_result", "item"}:
                first_hits = (
                    (rule, select(node, rule["selector"])[:1]) for rule in rules[name]
                )
                candidates = (
                    (rule, hit.text().strip())
                    for rule, hits in first_hits
                    for hit in hits
                )
                rule, texts[name] = next(
                    (pair for pair in candidates if pair[1]), (None, None)
                )
                cases.append((name, rule))
            items.append(
                {"item_no": item_no} | {f"{n}_text": texts.get(n) for n in ITEM_FIELDS}
            )
    if not html:
        outcome = "not_loaded"
    elif list_rule:
        outcome = "items" if items else "empty_list"
    else:
        outcome = "no_result" if content_rule else "unrecognised"
    return {
        "outcome": outcome,
        "items": items,
        "cases": cases,
        "usable": bool(list_rule or content_rule),
    }


@cache
def read_all(data_dir):
    """Return all pages with their `read_page` results and ``file_path``, in fetch order."""
    rules = defaultdict(list)
    for rule in sorted(
        read_table_rows(data_dir, "page_selectors"), key=lambda row: row["try_order"]
    ):
        rules[rule["field_name"]].append(rule)
    path_template = "{flight_date}/{fetched_at:%F}/{origin}-{destination}.csv"
    pages = [
        page
        | read_page(page["html"], rules)
        | {"file_path": path_template.format(**page)}
        for page in read_table_rows(data_dir, "search_pages")
    ]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def _offer(page, item):
    flight_no, *aircraft = (item["flight_no_text"] or "").split() or [None]
    arrival = item["arrive_time_text"] or ""
    transfer = item["transfer_text"] or ""
    digit_groups = re.findall(
        "[0-9０-９]+", re.sub("[ ,]", "", item["price_text"] or "")
    )
    stops = re.findall("上海", transfer) + re.findall("(?<=转)[一-龥]+", transfer)
    return {
        "item_no": item["item_no"],
        "flight_no": flight_no,
        "airline_name": item["airline_text"],
        "aircraft_type": " ".join(aircraft) or None,
        "departure_city": page["origin"],
        "departure_airport": item["depart_airport_text"],
        "departure_terminal": item["depart_terminal_text"],
        "departure_time": item["depart_time_text"],
        "arrival_city": page["destination"],
        "arrival_airport": item["arrive_airport_text"],
        "arrival_terminal": item["arrive_terminal_text"],
        "arrival_time": next(iter(arrival.split()), None),
        "arrival_next_day": any(
            marker in arrival.lower() for marker in ("+1", "次日", "day")
        ),
        "duration": item["duration_text"],
        "price": (
            int(digit_groups[0]) if digit_groups and len(digit_groups[0]) <= 18 else 0
        ),
        "transit_city": next(iter(stops), None),
        "flight_date": page["flight_date"],
        "data_get_time": page["fetched_at"],
    }


def extract_page_offers(page):
    """Return all flights on a page from `read_all`, and the subset connecting via the hub."""
    offers = [_offer(page, item) for item in page["items"]]
    flights = [
        offer for offer in offers if offer["flight_no"] or offer["departure_time"]
    ]
    return flights, [flight for flight in flights if flight["transit_city"] == "上海"]


def select_captured_offers(page):
    """Return the offers that a page-order capture retains for a page from `read_all`."""
    flights, hub_flights = extract_page_offers(page)
    return (hub_flights or flights)[:5]


def get_earliest_usable_pages(data_dir):
    """Return the earliest usable page for each file path."""
    return {
        page["file_path"]: page
        for page in reversed(read_all(data_dir))
        if page["usable"]
    }
