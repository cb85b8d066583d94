"""Offer schema: columns, keys and their representation in lake CSV files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Offer columns in file order, mapped to their CSV headers.
OFFER_HEADERS = {
    "flight_no": "航班号",
    "airline_name": "航空公司",
    "aircraft_type": "机型",
    "departure_city": "出发城市",
    "departure_airport": "出发机场",
    "departure_terminal": "出发航站楼",
    "departure_time": "出发时间",
    "arrival_city": "到达城市",
    "arrival_airport": "到达机场",
    "arrival_terminal": "到达航站楼",
    "arrival_time": "到达时间",
    "arrival_next_day": "次日到达",
    "duration": "飞行时长",
    "price": "价格",
    "transit_city": "中转城市",
    "flight_date": "航班日期",
    "data_get_time": "数据获取时间",
}
OFFER_COLUMNS = list(OFFER_HEADERS)

# Column data types of a parsed offer.
OFFER_TYPES = dict.fromkeys(OFFER_COLUMNS, "string") | {
    "arrival_next_day": "boolean",
    "price": "bigint",
    "flight_date": "date",
    "data_get_time": "timestamp_ntz",
}

# CSV values treated as null in lake files.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Raw text fields of a search result item. Field NAME is stored in column NAME_text.
ITEM_FIELDS = [
    "airline",
    "flight_no",
    "depart_time",
    "depart_airport",
    "depart_terminal",
    "arrive_time",
    "arrive_airport",
    "arrive_terminal",
    "duration",
    "price",
    "transfer",
]
ITEM_TEXT_COLUMNS = [f"{field}_text" for field in ITEM_FIELDS]

# Offers cannot be ranked without these columns.
REQUIRED_COLUMNS = ["departure_city", "arrival_city", "departure_time", "price"]

ROUTE_KEY = ["departure_city", "arrival_city"]
ROUTE_DATE_KEY = [*ROUTE_KEY, "flight_date"]
ROUTE_FOLDER_KEY = [*ROUTE_KEY, "date_folder"]
DEPARTURE_KEY = [*ROUTE_FOLDER_KEY, "departure_time"]
SEARCH_KEY = ["origin", "destination", "flight_date"]


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of `required_cols`."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"the input lacks required columns: {', '.join(missing_cols)}"
        )
