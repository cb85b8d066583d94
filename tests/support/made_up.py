"""Synthetic input tables for the tests, including all corrupt files and edge-case strings.

Values are sampled from short lists so that ties, duplicates and hot keys are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from faresift.schema import ITEM_FIELDS, ITEM_TEXT_COLUMNS, OFFER_COLUMNS, OFFER_HEADERS

TEXT = pa.string()
ID = pa.int64()
NUMBER = pa.int32()
DAY = pa.date32()
TIME = pa.timestamp("us")
_PAGE_LOAD_FIELDS = {
    "plan_id": ID,
    "origin": TEXT,
    "destination": TEXT,
    "flight_date": DAY,
    "fetched_at": TIME,
}
SCHEMAS = {
    "flight_offers": {"offer_id": ID, "source_file": TEXT, "date_folder": TEXT}
    | dict.fromkeys(OFFER_COLUMNS, TEXT)
    | {"arrival_next_day": pa.bool_(), "flight_date": DAY, "data_get_time": TIME},
    "lake_files": {"file_path": TEXT, "modified_at": TIME, "file_bytes": pa.binary()},
    "crawl_plans": {"plan_id": ID, "run_date": DAY}
    | dict.fromkeys(["origins", "destinations"], pa.list_(TEXT))
    | dict.fromkeys(["hub_city", "begin_date", "end_date"], TEXT)
    | dict.fromkeys(["crawl_days", "days_interval", "start_interval"], NUMBER),
    "search_pages": {"page_id": ID, **_PAGE_LOAD_FIELDS, "html": TEXT},
    "searches": {"search_id": ID, **_PAGE_LOAD_FIELDS},
    "item_texts": {"search_id": ID, "item_no": NUMBER, "read_at": TIME}
    | dict.fromkeys(ITEM_TEXT_COLUMNS, TEXT),
    "page_selectors": {"field_name": TEXT, "try_order": NUMBER, "selector": TEXT},
    "city_codes": {"city": TEXT, "code": TEXT},
}

CITY_CODES = {
    "上海": "HUB",
    "甲城": "AAA",
    "乙城": "BBB",
    "老乙城区": "BBB",
    "丙三城": "CCC",
}
CITIES = [
    *CITY_CODES,
    "上海",
    "上海",
    "hub",
    "aaa",
    "BBB",
    "ddd",
    "Lima",
    "A-B",
    "1:2",
    "NA",
    "_x",
]
EDGE_CASE_CITIES = [None, "", " ", "\u3000上海", "甲城 ", "𠀀𠀁𠀂"]
TIMES = [
    "00:00",
    "02:30",
    "06:00",
    "08:00",
    "10:00",
    "12:00",
    "14:59",
    "15:00",
    "17:59",
    "18:00",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "待定",
    "9:05",
    "09:05",
    "１５:３０",
    "15：30",
    "27:75",
    "115:305",
    "约\u300016:10",
]
FARES = [
    "100",
    "101",
    "150",
    "180",
    "200",
    "200",
    "300",
    "450",
    "0500",
    "2000",
    "999999999",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "0",
    "00",
    "暂无",
    "￥1,240",
    "¥1,240.50",
    "１２０",
    "120\n",
    " 90 ",
    "-5",
    "90元-95元",
    "1234567890",
    "9" * 18,
    "1" * 19,
    "999999",
    "1e3",
    "¥ 1 050起",
    "12\xa0345",
]
TRANSITS = (
    [None] * 9
    + ["上海"] * 4
    + ["", "\u3000", "直飞", " 上海", "上海停留", "上海直飞", "乙城"]
)
DURATIONS = [
    "55分",
    "2小时",
    "120分",
    "2h 0m",
    "2小时5分",
    "1天",
    "1天5分",
    "1天2小时5分",
    "0分",
    None,
    "",
    "2h",
    "5分2小时",
    "12345分",
    "２小时",
    "3小时\n",
]
AIRLINES = [
    "甲航",
    "甲航",
    " 甲航\xa0",
    "乙航",
    "Air",
    "air",
    None,
    " ",
    'A "B", C',
    "上\n下",
    "null",
]
TRANSFERS = [
    None,
    "",
    "转上海1小时",
    "经 上海",
    "转乙城停留2小时",
    "转 乙城",
    "转BBB 转丙城",
    "直飞",
]

# Just before the Central European DST transition, when clocks jump from 02:00 to 03:00.
BEFORE_DST_START = datetime(2026, 3, 29, 1, 50)

SELECTORS = {
    "list": ["main > .never", ".board.wide", "ul.board", '[data-role="the trips"]'],
    "no_result": [".none", '[class*="no-trips"]', '[class*=""]'],
    "item": [".board .card", '[class*="card"]', 'li[data-kind="trip"]'],
    "aircraft": [".flight_no"],
    **{
        field: [f"main .{field} b", f".{field}", f'[class*="alt-{field}"]']
        for field in ITEM_FIELDS
    },
}


def write_tables(output_dir, **tables):
    """Write all input tables to `output_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def write_folder(output_dir, files):
    """Write `files` (a mapping of relative path to bytes) under `output_dir` and return its path."""
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
    return str(output_dir)


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named input table's schema. Omitted columns default to null."""
    table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_offer(offer_id, **overrides):
    """Return a default offer record with the given field overrides."""
    return {
        "offer_id": offer_id,
        "source_file": "c1/2026-04-01/2026-03-20/甲城-乙城.csv",
        "date_folder": "2026-04-01",
        "departure_city": "甲城",
        "arrival_city": "乙城",
        "departure_time": "15:00",
        "price": "500",
        "flight_date": date(2026, 4, 1),
        "data_get_time": datetime(2026, 3, 20, 12),
    } | overrides


def make_offers_df(spark, *row_overrides):
    """Create a DataFrame with one default offer per dict of overrides, with IDs starting at 1."""
    rows = [
        make_offer(offer_id) | overrides
        for offer_id, overrides in enumerate(row_overrides, 1)
    ]
    return make_df(spark, "flight_offers", rows)


def _sample_with_edge_cases(rng, typical_values, edge_cases):
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _generate_offers(rng):
    rows = []
    for file_index in range(420):
        is_hot_key = rng.random() < 0.3
        route = (
            ["甲城", "乙城"]
            if is_hot_key
            else [
                _sample_with_edge_cases(rng, CITIES, EDGE_CASE_CITIES) for _ in range(2)
            ]
        )
        flight_date = date(2026, 3, 25) + timedelta(
            rng.choice([0, 2, 3, 3, 4, 4, 5, 16, 17, 18])
        )
        fetched_at = datetime(2026, 3, 23) + timedelta(
            rng.choice([-9, 0, 1, 2, 3, 5, 6, 7])
        )
        date_folder = _sample_with_edge_cases(
            rng, [str(flight_date)], [f"{flight_date}_bak", "2026-13-40", ""]
        )
        path = f"c{rng.randrange(3)}/{date_folder}/{fetched_at:%F}/{route[0]}-{route[1]}.csv"
        path = _sample_with_edge_cases(
            rng, [path], [path, path, "loose.csv", "c1/loose.csv"]
        )
        for _ in range(150 if file_index == 0 else rng.randint(1, 7)):
            read_at = fetched_at + timedelta(seconds=rng.choice([0, 0, 9000, 86399.5]))
            rows.append(
                {
                    "source_file": path,
                    "date_folder": date_folder,
                    "flight_no": rng.choice(["X1", "X2", None]),
                    "airline_name": rng.choice(AIRLINES),
                    "departure_city": route[0],
                    "departure_time": _sample_with_edge_cases(
                        rng, TIMES, EDGE_CASE_TIMES
                    ),
                    "arrival_city": route[1],
                    "arrival_time": _sample_with_edge_cases(
                        rng, TIMES, [*EDGE_CASE_TIMES, "06:00+1", "24:00"]
                    ),
                    "arrival_next_day": rng.choice([False, False, True, None]),
                    "duration": rng.choice(DURATIONS),
                    "price": _sample_with_edge_cases(rng, FARES, EDGE_CASE_PRICES),
                    "transit_city": rng.choice(TRANSITS),
                    "flight_date": _sample_with_edge_cases(
                        rng, [flight_date], [None, flight_date + timedelta(1)]
                    ),
                    "data_get_time": _sample_with_edge_cases(
                        rng, [read_at], [read_at, None]
                    ),
                }
            )
    rows += rng.sample(rows, 100)
    ids = rng.sample(range(-50, 4000), len(rows))
    return [row | {"offer_id": offer_id} for row, offer_id in zip(rows, ids)]


def _generate_lake_file(rng, offers):
    columns = _sample_with_edge_cases(
        rng, [OFFER_COLUMNS], [rng.sample(OFFER_COLUMNS, 15), OFFER_COLUMNS[:14]]
    )
    extra_columns = _sample_with_edge_cases(
        rng, [[]], [["备注"], ["价格"], ["备注", "备注"], ["a,b"]]
    )
    prices = rng.choice(
        [FARES, FARES + EDGE_CASE_PRICES, ["12.75", " +7 ", "-3.5", "N/A", "1" * 19]]
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow([OFFER_HEADERS[name] for name in columns] + extra_columns)
    for record in rng.choices(offers, k=rng.choice([0, 1, 3, 5, 5, 40])):
        cells = [
            (record | {"price": rng.choice(prices)}).get(name) for name in columns
        ] + extra_columns
        writer.writerow(
            _sample_with_edge_cases(
                rng, [cells], [cells[:5], [], [""], ["tRUE"] * len(cells)]
            )
        )
    trailing_text = _sample_with_edge_cases(
        rng, [""], ['X9,"cut off', "," * 30, '"a"b,c"d', " ", '"x"",\n']
    )
    encoding = _sample_with_edge_cases(rng, ["utf-8-sig", "utf-8", "gbk"], ["utf-16"])
    content = (buffer.getvalue() + trailing_text).encode(encoding, "replace")
    return _sample_with_edge_cases(
        rng, [content], [b"", b"\xef\xbb\xbf\r\n\n", content + b"\xff", b"\n" + content]
    )


def _generate_lake_files(rng, offers):
    files = {}
    for _ in range(160):
        route = f"{rng.choice(CITIES[:3])}-{rng.choice(CITIES[:3])}"
        flight_date = f"2026-04-0{rng.randint(3, 5)}"
        fetch_date = f"2026-03-{rng.randint(20, 31)}"
        edge_case_paths = [
            f"{flight_date}_bak/{fetch_date}/{route}.csv",
            f"{flight_date}/_again 1%20[a]/{route}.csv",
            f"{flight_date}/{fetch_date}/.{route}.csv",
            f"{flight_date}/again 12:30/1:{route}.csv",
            f"{flight_date}/{fetch_date}/{route}.CSV",
            f"{flight_date}/{fetch_date}/old.csv/{route}.csv",
            f"{flight_date}/{route}.csv",
            f"old-{flight_date}/{fetch_date}/{route}.csv",
            f"2026-04-99/{fetch_date}/{route}.csv",
            f"{flight_date}.csv",
        ]
        path = _sample_with_edge_cases(
            rng, [f"{flight_date}/{fetch_date}/{route}.csv"], edge_case_paths
        )
        files[path] = _generate_lake_file(rng, offers)
    files.update({path: _generate_lake_file(rng, offers) for path in edge_case_paths})
    return [
        {
            "file_path": path,
            "modified_at": BEFORE_DST_START + timedelta(minutes=n),
            "file_bytes": content,
        }
        for n, (path, content) in enumerate(files.items())
    ]


def _generate_plans(rng):
    edge_case_dates = [
        "2026-02-30",
        "2026-4-3",
        "2026-04-03 ",
        "2026-04-03\n",
        "0000-01-01",
        "soon",
    ]
    return [
        {
            "plan_id": plan_id,
            "run_date": date(2026, 3, rng.randint(28, 29)),
            "origins": rng.choices([*CITIES[:3], "A-B", None], k=rng.randint(0, 3)),
            "destinations": rng.choices([*CITIES, None], k=rng.randint(0, 5)),
            "hub_city": rng.choice(["上海", "乙城"]),
            "begin_date": _sample_with_edge_cases(
                rng, [None, "", "2026-03-28", "2026-04-03"], edge_case_dates
            ),
            "end_date": _sample_with_edge_cases(
                rng, [None, "", "2026-03-29", "2026-04-11"], edge_case_dates
            ),
            "crawl_days": rng.choice([-1, 0, 1, 7, 7, 30]),
            "days_interval": rng.choice([-1, 0, 1, 1, 3, 7]),
            "start_interval": rng.choice([-2, 0, 1, 6]),
        }
        for plan_id in range(120)
    ]


def _generate_page_load(rng):
    seconds = rng.choice([0, 300, 600.5, 900, 1200.5, 4000, 4301, 79700, 79900])
    return {
        "plan_id": rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, 5000, -1]),
        "origin": rng.choice([*CITIES[:3], "NA", "_x"]),
        "destination": rng.choice(CITIES[:3]),
        "flight_date": rng.choice(
            [date(2026, 3, 28), date(2026, 3, 29), date(2026, 4, 4)]
        ),
        "fetched_at": BEFORE_DST_START + timedelta(seconds=seconds),
    }


def _generate_item(rng):
    return {
        column: rng.choice([None, " ", "T1", "\xa0甲 机场\n", "a<b>&c"])
        for column in ITEM_TEXT_COLUMNS
    } | {
        "airline_text": rng.choice(AIRLINES),
        "flight_no_text": rng.choice(
            [None, "\u3000", "X1", "X2\xa0 Jet\n7 (M) ", "N/A"]
        ),
        "depart_time_text": rng.choice([None, None, "\n", " 15:30 ", "９:05", *TIMES]),
        "arrive_time_text": rng.choice(
            [None, "", "09:40+1", "09:40\n次日", "9:40 +2", "1 DAY"]
        ),
        "price_text": rng.choice(FARES + EDGE_CASE_PRICES),
        "transfer_text": rng.choice(TRANSFERS),
    }


def _generate_items(rng, searches):
    delays = [timedelta(seconds=seconds) for seconds in (-1, 0, 2.7, 300, 300.5)]
    rows = [
        {
            "search_id": search["search_id"],
            "item_no": item_no,
            "read_at": search["fetched_at"] + rng.choice(delays),
            **_generate_item(rng),
        }
        for search in searches
        for item_no in range(
            1, 200 if search["search_id"] == 7 else rng.choice([1, 2, 3, 10])
        )
    ]
    rows += rng.choices(rows, k=120)
    rng.shuffle(rows)
    return rows


def _generate_item_markup(rng):
    fields = []
    for column, text in _generate_item(rng).items():
        if text is not None:
            field = column.removesuffix("_text")
            text = escape(text).replace("\n", "<br>")
            variants = [
                f'<div class="{field}"><b>{text}</b><b>second</b></div>',
                f'<p title="a>b" class="x\n{field}"><b> </b><img><!-- <b>no</b> -->{text}</p>',
                f'<i class="{field}-tip">tip</i><SPAN CLASS="m-alt-{field}_3">{text}</SPAN>',
                f'<u class="{field}"></u><u class="{field}">{text}<script>"<b>&amp;"</script></u>',
            ]
            fields.append(
                rng.choice(variants).replace("\xa0", "&nbsp;").replace("¥", "&#165;")
            )
    return "".join(rng.sample(fields, len(fields)))


def _generate_page(rng):
    items = [_generate_item_markup(rng) for _ in range(rng.choice([0, 1, 3, 8, 20]))]
    layouts = [
        (
            '<div class="wide  board">{}</div>',
            '<div id="{n}" class="card">{item}</div>',
        ),
        (
            '<ul class="board">{}</ul><p class="none"></p>',
            '<li class="m-card"><a class="card-tip">{item}</a></li>',
        ),
        ('<ol data-role="the trips">{}</ol>', '<li data-kind="trip">{item}</li>'),
    ]
    container_template, item_template = rng.choice(layouts)
    items_html = "".join(
        item_template.format(n=n, item=item) for n, item in enumerate(items)
    )
    failure_bodies = [
        '<p class="x-no-trips">none</p>',
        '<p class="Board wide">captcha</p>',
        items_html,
    ]
    body = (
        rng.choice(failure_bodies)
        if rng.random() < 0.35
        else container_template.format(items_html)
    )
    decoy = '<div class="board wide"><div class="card"></div></div>'
    head = f"<head><meta><style>.card{{}}</style><script>x='{decoy}'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- {decoy} --><main>{body}</main></body></html>"
    return _sample_with_edge_cases(rng, [page], [None, ""])


def write_edge_case_tables(output_dir, seed=1):
    """Write a full set of edge-case input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    offers = _generate_offers(rng)
    searches = [
        {"search_id": search_id, **_generate_page_load(rng)} for search_id in range(160)
    ]
    page_loads = [
        _generate_page_load(rng) | {"plan_id": rng.choice([1, 1, 2])}
        for _ in range(170)
    ]
    return write_tables(
        output_dir,
        flight_offers=offers,
        lake_files=_generate_lake_files(rng, offers),
        crawl_plans=_generate_plans(rng),
        search_pages=[
            {"page_id": n, **load, "html": _generate_page(rng)}
            for n, load in enumerate(page_loads)
        ],
        searches=searches[3:],
        item_texts=_generate_items(rng, searches),
        page_selectors=[
            {"field_name": field, "try_order": 10 * order - 10, "selector": selector}
            for field, selectors in SELECTORS.items()
            for order, selector in reversed(list(enumerate(selectors)))
        ],
        city_codes=[{"city": city, "code": code} for city, code in CITY_CODES.items()],
    )
