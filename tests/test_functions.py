"""Test the column functions on edge-case strings."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from faresift.functions import paths, prices, text, times, trips


def transit_city(transfer_text):
    return trips.transit_city(transfer_text, "上海")


def flight_type(transit):
    return trips.type_label(trips.type_priority(transit, lit(None), "上海"), "上海")


EXAMPLES = {
    text.strip: {"\u3000\xa0 a b\n\t": "a b", " ": "", None: None},
    text.has_text: {"\u3000": False, None: False, " a": True},
    text.first_token: {"X6\nJet(中)": "X6", "14:10+1": "14:10+1", "\xa0": None},
    text.other_tokens: {"X6\xa0 A\n B ": "A B", "X6": None, " ": None, None: None},
    text.upper: {"nrt": "NRT", "straße": "STRASSE", "ié": "IÉ", "丽江": "丽江"},
    text.parse_boolean: {"tRUE": True, "False": False, "1": None, " true": None},
    times.clock_text: {
        "9:05 ": "09:05",
        "123:456": "23:45",
        "25:99": "25:99",
        "１５:３０": "１５:３０",
        "15：30": None,
        "待定": None,
    },
    times.clock_hour: {"１５:３０": 15, "9:05": 9, "1:2": None, None: None},
    times.minute_of_day: {"23:59+1": 1439, "24:00": None, "9:05": None, " 09:05": None},
    times.duration_minutes: {
        "1天2小时5分": 1565,
        "3小时": 180,
        "2h 55m": 175,
        "2h": None,
        "12345分": None,
        "55分\n": None,
        "": None,
    },
    times.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "2026-02-30": None,
        "2026-4-6": None,
        "2026-04-06\n": None,
        "0000-01-01": None,
    },
    times.parse_timestamp: {
        "2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30),
        "2026-03-29 24:00:00": None,
        "2026-03-29T02:30:00": None,
    },
    prices.shown_price: {
        "¥3,830.50": 3830,
        "￥ １ ２00起": 1200,
        "暂无": 0,
        "1" * 19: 0,
        None: 0,
    },
    prices.joined_digits: {
        "¥3,830.50": 383050,
        "¥1200起-¥1500": 12001500,
        "0": 0,
        "9" * 18: 10**18 - 1,
        "1" * 19: 999999,
        "暂无": 999999,
        None: 999999,
    },
    prices.whole_part: {
        "3830.50": 3830,
        " -3.9 ": -3,
        "+7": 7,
        "1" * 19: 999999,
        None: 999999,
    },
    prices.is_decimal_number: {
        " +1.5 ": True,
        "1.": False,
        ".5": False,
        "1e3": False,
        "1d": False,
    },
    prices.fare: {
        "007": 7,
        "000": None,
        "1234567890": None,
        "１２": None,
        "12\n": None,
    },
    trips.lands_next_day: {
        "14:10+1": True,
        "次日": True,
        "1Day": True,
        "+2": False,
        None: False,
    },
    transit_city: {
        "转大阪 上海": "上海",
        "转大阪2小时": "大阪",
        "转大阪停留": "大阪停留",
        "转Seoul": None,
    },
    flight_type: {
        None: "直飞",
        "\u3000": "直飞",
        "上海直飞": "直飞",
        "上海虹桥": "上海中转",
        "大阪": "其他中转",
    },
    paths.misplacement: {
        "2026-04-07_bak/any/a.csv": None,
        "2026-04-07/a.csv": "wrong_depth",
        "screenshot/b/a.png": "not_dated",
        "2026-04-07/b/a.CSV": "not_csv",
    },
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_column_function_handles_edge_cases(spark, function):
    input_df = spark.range(1).select(
        explode(lit(list(EXAMPLES[function]))).alias("text")
    )
    assert (
        dict(input_df.select("text", function(col("text"))).collect())
        == EXAMPLES[function]
    )
