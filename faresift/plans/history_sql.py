"""DuckDB SQL equivalents of the fare history queries."""

from faresift.plans.offers_sql import ITEMS_SQL, OFFERS_SQL

_SERIES_KEY_SQL = "departure_city, arrival_city, flight_date"

LOW_FARE_CALENDAR_SQL = f"""
WITH {OFFERS_SQL},
latest AS (
    SELECT * FROM daily_lows QUALIFY fetch_day = max(fetch_day) OVER (PARTITION BY {_SERIES_KEY_SQL})
),
days AS (
    SELECT departure_city, arrival_city,
        unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
            AS flight_date
    FROM latest GROUP BY departure_city, arrival_city
),
flex AS (
    SELECT days.*, latest.low_fare AS flex_fare, latest.flight_date AS flex_date
    FROM days JOIN latest USING (departure_city, arrival_city)
    WHERE abs(latest.flight_date - days.flight_date) <= 3
    QUALIFY row_number() OVER (
        PARTITION BY departure_city, arrival_city, days.flight_date
        ORDER BY flex_fare, abs(flex_date - days.flight_date), flex_date) = 1
)
SELECT * FROM days LEFT JOIN latest USING ({_SERIES_KEY_SQL}) LEFT JOIN flex USING ({_SERIES_KEY_SQL})
"""

PRICE_HISTORY_SQL = f"""
WITH {OFFERS_SQL},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY {_SERIES_KEY_SQL} ORDER BY fetch_day)
        - row_number() OVER (PARTITION BY {_SERIES_KEY_SQL}, low_fare ORDER BY fetch_day) AS island
    FROM daily_lows
),
periods AS (
    SELECT {_SERIES_KEY_SQL}, low_fare, island, min(fetch_day) AS valid_from, count(*) AS n_fetch_days
    FROM islands GROUP BY ALL
)
SELECT {_SERIES_KEY_SQL}, valid_from, lead(valid_from) OVER history AS valid_to, low_fare,
    low_fare - lag(low_fare) OVER history AS fare_change, n_fetch_days
FROM periods WINDOW history AS (PARTITION BY {_SERIES_KEY_SQL} ORDER BY valid_from)
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {OFFERS_SQL},
flights AS (
    SELECT {_SERIES_KEY_SQL}, fetch_day, to_json([flight_no, departure_time]) AS flight, min(fare) AS fare
    FROM date_fares GROUP BY ALL
),
steps AS (
    SELECT {_SERIES_KEY_SQL}, fetch_day,
        lag(fetch_day) OVER (PARTITION BY {_SERIES_KEY_SQL} ORDER BY fetch_day) AS previous_day
    FROM daily_lows QUALIFY previous_day IS NOT NULL
),
newer AS (SELECT * FROM steps JOIN flights USING ({_SERIES_KEY_SQL}, fetch_day)),
older AS (
    SELECT * FROM steps
    JOIN (SELECT * RENAME (fetch_day AS previous_day) FROM flights) USING ({_SERIES_KEY_SQL}, previous_day)
)
SELECT {_SERIES_KEY_SQL}, fetch_day, previous_day,
    count(*) FILTER (older.fare IS NULL) AS n_new,
    count(*) FILTER (newer.fare IS NULL) AS n_gone,
    count(*) FILTER (newer.fare < older.fare) AS n_cheaper,
    count(*) FILTER (newer.fare > older.fare) AS n_dearer,
    count(*) FILTER (newer.fare = older.fare) AS n_same
FROM newer FULL JOIN older USING ({_SERIES_KEY_SQL}, fetch_day, previous_day, flight) GROUP BY ALL
"""

FARES_BY_LEAD_WEEK_SQL = f"""
WITH {OFFERS_SQL},
marked_up AS (
    SELECT *, low_fare / min(low_fare) OVER (PARTITION BY {_SERIES_KEY_SQL}) AS markup
    FROM daily_lows WHERE fetch_day <= flight_date
)
SELECT departure_city, arrival_city, ((flight_date - fetch_day) // 7)::INT AS lead_week,
    count(*) AS n_lows, avg(low_fare) AS mean_low, median(low_fare::DOUBLE) AS median_low,
    avg(markup) AS mean_markup
FROM marked_up GROUP BY ALL
"""

LAST_KNOWN_FARE_COMPARISON_SQL = f"""
WITH {OFFERS_SQL}, {ITEMS_SQL},
fresh AS (
    SELECT search_id, min(price) AS search_fare FROM items WHERE is_offer AND price > 0 GROUP BY ALL
),
known AS (
    SELECT search_id, max(fetch_day) AS known_day, arg_max(low_fare, fetch_day) AS known_fare
    FROM searches JOIN daily_lows
        ON departure_city = origin AND arrival_city = destination
        AND daily_lows.flight_date = searches.flight_date AND fetch_day < fetched_at::DATE
    GROUP BY ALL
)
SELECT search_id, search_fare, known_day, known_fare, search_fare - known_fare AS fare_change
FROM searches LEFT JOIN fresh USING (search_id) LEFT JOIN known USING (search_id)
"""
