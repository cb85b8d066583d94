"""DuckDB CTEs for offers and items, shared by the other ``*_sql`` modules.

Those modules are the reference implementations that tests compare the Spark jobs against. They are
deliberately naive and ignore scalability, so they share no optimizations with the jobs under test.
"""

SPACE_CHARACTERS = r"\t-\r\x1c-\x20\x85\pZ"
SPACE_PATTERN = f"[{SPACE_CHARACTERS}]"
TIME_PATTERN = "([0-9０-９]{1,2}):([0-9０-９]{2})"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `text`."""
    return f"regexp_replace({text}, '^{SPACE_PATTERN}+|{SPACE_PATTERN}+$', '', 'g')"


def to_ascii(text: str) -> str:
    """Return SQL that converts full-width digits in `text` to ASCII."""
    return f"translate({text}, '０１２３４５６７８９', '0123456789')"


def to_date(text: str) -> str:
    """Return SQL that strictly parses `text` as a yyyy-MM-dd date, yielding null if invalid."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {matches_format} AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END"


def to_code(city: str) -> str:
    """Return SQL that resolves `city` to its search code."""
    code_lookup = (
        f"(SELECT listed.code FROM city_codes listed WHERE listed.city = {city})"
    )
    return (
        f"if(length({city}) = 3, upper({city}), coalesce({code_lookup}, upper({city})))"
    )


HUB_CODE = to_code("'上海'")

OFFERS_SQL = f"""
offers AS (
    SELECT *,
        CASE WHEN transit_city IS NULL OR {strip("transit_city")} = ''
                  OR transit_city LIKE '%直飞%' OR {strip("arrival_city")} = '上海' THEN 0
             WHEN transit_city LIKE '%上海%' THEN 1 ELSE 2 END AS type_priority,
        ['直飞', '上海中转', '其他中转'][type_priority + 1] AS flight_type,
        nullif(regexp_extract(departure_time, '{TIME_PATTERN}', 1), '') AS hour_text,
        nullif(regexp_extract(departure_time, '{TIME_PATTERN}', 2), '') AS minute_text,
        lpad(hour_text, 2, '0') || ':' || minute_text AS depart_hhmm,
        coalesce({to_ascii("hour_text")} IN ('15', '16', '17'), false) AS in_window,
        CASE WHEN in_window THEN 0 ELSE 1 END AS time_priority,
        regexp_replace({to_ascii("price")}, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 18 THEN try_cast(digits AS BIGINT)
             ELSE 999999 END AS price_num,
        CASE WHEN regexp_full_match(price, '[0-9]{{1,9}}')
             THEN nullif(try_cast(price AS BIGINT), 0) END AS fare,
        data_get_time::DATE AS fetch_day
    FROM flight_offers
),
route_fares AS (
    SELECT * FROM offers
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND fare IS NOT NULL
),
date_fares AS (SELECT * FROM route_fares WHERE flight_date IS NOT NULL),
daily_lows AS (
    SELECT departure_city, arrival_city, flight_date, fetch_day, min(fare) AS low_fare
    FROM date_fares WHERE fetch_day IS NOT NULL GROUP BY ALL
)
"""

CODED_OFFERS_SQL = f"""
{OFFERS_SQL},
coded AS (
    SELECT *, {to_code("departure_city")} AS from_code, {to_code("arrival_city")} AS to_code,
        date_trunc('week', flight_date)::DATE AS week_start
    FROM offers
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND flight_date IS NOT NULL
),
hub AS (SELECT {HUB_CODE} AS code),
legs AS (
    SELECT from_code, to_code, flight_date, offer_id, fare,
        flight_date + try_cast(departure_time[1:5] AS TIME) AS leaves,
        flight_date + coalesce(arrival_next_day, false)::INT + try_cast(arrival_time[1:5] AS TIME)
            AS lands
    FROM coded
    WHERE transit_city IS NULL
        AND regexp_matches(departure_time, '^([01][0-9]|2[0-3]):[0-5][0-9]')
        AND regexp_matches(arrival_time, '^([01][0-9]|2[0-3]):[0-5][0-9]')
)
"""

ITEMS_SQL = f"""
items AS (
    SELECT *,
        nullif({strip("flight_no_text")}, '') AS number_text,
        nullif({strip("depart_time_text")}, '') AS departure_time,
        regexp_split_to_array(number_text, '{SPACE_PATTERN}+') AS tokens,
        tokens[1] AS flight_no,
        number_text IS NOT NULL OR departure_time IS NOT NULL AS is_offer,
        coalesce(transfer_text LIKE '%上海%', false) AS via_hub,
        regexp_extract(replace(replace({to_ascii("price_text")}, ',', ''), ' ', ''), '[0-9]+')
            AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 18 THEN try_cast(digits AS BIGINT) ELSE 0 END
            AS price
    FROM (SELECT DISTINCT * FROM item_texts)
)
"""
