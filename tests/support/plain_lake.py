"""Plain Python reference implementation of lake file parsing and offer ranking."""

import csv
import io
import re
from datetime import datetime

from faresift.schema import NULL_MARKERS, OFFER_HEADERS
from faresift.sources.export import EXPORT_COLUMNS

_EOF_MARKER = "end of file"


def read_file(path, content):
    """Parse a lake file and return its status, encoding, header and data rows."""
    segments = path.split("/")
    if len(segments) != 3:
        return "wrong_depth", None, None, None
    if not re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", path):
        return "not_dated", None, None, None
    if not path.endswith(".csv"):
        return "not_csv", None, None, None
    utf8_name = "utf-8-bom" if content.startswith(b"\xef\xbb\xbf") else "utf-8"
    for codec, encoding in (("utf-8-sig", utf8_name), ("gbk", "gbk")):
        try:
            text = content.decode(codec)
        except UnicodeDecodeError:
            continue
        # Append an EOF marker to detect an unclosed quote, which would include it in the field.
        *rows, last_row = filter(
            None, csv.reader(io.StringIO(f"{text}\n{_EOF_MARKER}", newline=""))
        )
        if last_row != [_EOF_MARKER] or any(len(row) > len(rows[0]) for row in rows):
            return "malformed", None, None, None
        if not rows:
            return "no_header", None, None, None
        return "loaded" if rows[1:] else "header_only", encoding, rows[0], rows[1:]
    return "undecodable", None, None, None


def parse_file_records(path, content):
    """Parse a file into dicts of raw string values and source metadata."""
    _, _, header, rows = read_file(path, content)
    records = []
    for row_no, row in enumerate(rows or [], 1):
        cells = {name: cell for name, cell in reversed(list(zip(header, row)))}
        record = {
            "source_file": path,
            "row_no": row_no,
            "date_folder": path.split("/")[0],
        }
        for column, name in OFFER_HEADERS.items():
            record[column] = (
                None if cells.get(name) in ("", *NULL_MARKERS) else cells.get(name)
            )
        records.append(record)
    return records


def with_prices(records):
    """Return a single file's records with ``numeric_file`` and ``price_num`` added."""
    prices = [record["price"] for record in records]
    is_numeric = all(
        re.fullmatch(r" *[-+]?[0-9]+(\.[0-9]+)? *", price) for price in prices if price
    )
    priced_records = []
    for record in records:
        text = record["price"] or ""
        digits = "".join(
            re.findall("[0-9０-９]", text.split(".")[0] if is_numeric else text)
        )
        digits = str(int(digits)) if is_numeric and digits else digits
        sign = -1 if is_numeric and "-" in text else 1
        price_num = sign * int(digits) if 0 < len(digits) <= 18 else 999999
        priced_records.append(
            record | {"numeric_file": is_numeric, "price_num": price_num}
        )
    return priced_records


def merge_file_records(files, transform=list):
    """Apply `transform` to each file's records and concatenate the results."""
    per_file = (
        transform(parse_file_records(file["file_path"], file["file_bytes"]))
        for file in files
    )
    return [record for records in per_file for record in records]


def to_boolean(text):
    """Parse "true" or "false" case-insensitively; return None for any other value."""
    return {"true": True, "false": False}.get((text or "").lower())


def to_time(text, fmt="%Y-%m-%d %H:%M:%S"):
    """Parse `text` as a datetime; return None unless it matches `fmt` exactly."""
    try:
        timestamp = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(fmt) == text else None


def to_date(text):
    """Parse `text` as a date; return None unless it matches yyyy-MM-dd exactly."""
    timestamp = to_time(text, "%Y-%m-%d")
    return timestamp and timestamp.date()


def _get_type_priority(record):
    transit = (record["transit_city"] or "").strip()
    if (
        not transit
        or "直飞" in transit
        or (record["arrival_city"] or "").strip() == "上海"
    ):
        return 0
    return 1 if "上海" in transit else 2


def flight_type(record):
    """Return the record's flight type label."""
    return ["直飞", "上海中转", "其他中转"][_get_type_priority(record)]


def in_window(record):
    """Return whether the departure hour is in the afternoon window (15 to 17 inclusive)."""
    hours = re.findall(
        "([0-9０-９]{1,2}):[0-9０-９]{2}", record["departure_time"] or ""
    )
    return bool(hours) and int(hours[0]) in (15, 16, 17)


def get_best_records(records):
    """Return the top-ranked record per departure, in rank order. Requires ``price_num``."""

    def sort_key(record):
        position = record["source_file"], record["row_no"]
        return (
            _get_type_priority(record),
            not in_window(record),
            record["price_num"],
            position,
        )

    best_by_departure = {}
    for record in sorted(records, key=sort_key):
        key_columns = "departure_city", "arrival_city", "date_folder", "departure_time"
        best_by_departure.setdefault(
            tuple(record[name] for name in key_columns), record
        )
    return list(best_by_departure.values())


def get_top_ten(records):
    """Return the first ten results of `get_best_records`, formatted for display."""
    return [
        {
            name: record.get(name)
            for name in [*EXPORT_COLUMNS, "price_num", "source_file", "row_no"]
        }
        | {
            "place": rank,
            "flight_date": record["date_folder"],
            "flight_type": flight_type(record),
        }
        for rank, record in enumerate(get_best_records(records)[:10], 1)
    ]
