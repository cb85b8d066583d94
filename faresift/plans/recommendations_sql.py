"""DuckDB SQL equivalents of the top-N recommendation queries."""

from faresift.plans.offers_sql import OFFERS_SQL, strip, to_date
from faresift.plans.ranking_sql import (
    DEPARTURE_KEY_SQL,
    DEDUPLICATED_OFFERS_SQL,
    RANK_ORDER_SQL,
)

_LEADERBOARD_SQL = f"""
SELECT (row_number() OVER (ORDER BY {RANK_ORDER_SQL}))::INT AS place, date_folder AS flight_date,
    departure_city, departure_airport, departure_time, arrival_city, arrival_airport, arrival_time,
    arrival_next_day, transit_city, flight_type, airline_name, flight_no, aircraft_type, duration,
    price, price_num, offer_id
FROM kept QUALIFY place <= 10
"""

TOP_TEN_SQL = f"WITH {DEDUPLICATED_OFFERS_SQL} {_LEADERBOARD_SQL}"

PRICED_TOP_TEN_SQL = f"""
WITH {OFFERS_SQL},
kept AS (
    SELECT * FROM (SELECT * REPLACE (if(price_num = 0, 999999, price_num) AS price_num) FROM offers)
    QUALIFY row_number() OVER (PARTITION BY {DEPARTURE_KEY_SQL} ORDER BY {RANK_ORDER_SQL}) = 1
)
{_LEADERBOARD_SQL}
"""

STRICT_TOP_TEN_SQL = f"""
WITH {OFFERS_SQL},
kept AS (
    SELECT * FROM offers
    WHERE transit_city LIKE '%上海%' AND transit_city NOT LIKE '%直飞%' AND in_window
        AND {strip("arrival_city")} IS DISTINCT FROM '上海'
    QUALIFY row_number() OVER (
        PARTITION BY departure_city, arrival_city, date_folder ORDER BY price_num, offer_id) = 1
)
{_LEADERBOARD_SQL}
"""

TOP_TEN_PER_ROUTE_SQL = f"""
WITH {DEDUPLICATED_OFFERS_SQL}
SELECT departure_city, arrival_city,
    (row_number() OVER (PARTITION BY departure_city, arrival_city ORDER BY {RANK_ORDER_SQL}))::INT AS place,
    offer_id, date_folder, departure_time, flight_no, flight_type, price_num
FROM kept QUALIFY place <= 10
"""

TOP_TEN_PER_PLAN_SQL = f"""
WITH {OFFERS_SQL},
wishes AS (
    SELECT DISTINCT plan_id, unnest(origins) AS origin, destinations, hub_city,
        {to_date("begin_date")} AS first_date, {to_date("end_date")} AS last_date
    FROM crawl_plans
),
kept AS (
    SELECT plan_id, {DEPARTURE_KEY_SQL}, flight_type, {RANK_ORDER_SQL}
    FROM wishes JOIN offers ON departure_city = origin
    WHERE (list_contains(destinations, arrival_city) OR arrival_city = hub_city)
        AND flight_date >= coalesce(first_date, flight_date)
        AND flight_date <= coalesce(last_date, flight_date)
    QUALIFY row_number() OVER (PARTITION BY plan_id, {DEPARTURE_KEY_SQL} ORDER BY {RANK_ORDER_SQL}) = 1
)
SELECT plan_id, (row_number() OVER (PARTITION BY plan_id ORDER BY {RANK_ORDER_SQL}))::INT AS place,
    offer_id, {DEPARTURE_KEY_SQL}, flight_type, price_num
FROM kept QUALIFY place <= 10
"""

BOOKABLE_TOP_TEN_SQL = f"""
WITH {OFFERS_SQL},
latest AS (
    SELECT * FROM offers
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL
        AND fetch_day <= DATE '2026-03-25' AND flight_date > DATE '2026-03-25'
    QUALIFY fetch_day = max(fetch_day) OVER (PARTITION BY departure_city, arrival_city, flight_date)
),
kept AS (
    SELECT * FROM latest WHERE fare IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY departure_city, arrival_city, flight_date, departure_time ORDER BY {RANK_ORDER_SQL}) = 1
)
SELECT (row_number() OVER (ORDER BY {RANK_ORDER_SQL}))::INT AS place, offer_id, departure_city, arrival_city,
    flight_date, departure_time, fetch_day, flight_type, fare
FROM kept QUALIFY place <= 10
"""
