"""DuckDB reference queries for the offer rankings."""

from faresift.plans.offers_sql import OFFERS_SQL, strip, to_ascii, to_code

RANK_ORDER_SQL = "type_priority, time_priority, price_num, offer_id"
DEPARTURE_KEY_SQL = "departure_city, arrival_city, date_folder, departure_time"

DEDUPLICATED_OFFERS_SQL = f"""
{OFFERS_SQL},
kept AS (
    SELECT *, count(*) OVER departure AS n_offers,
        min(data_get_time) OVER departure AS first_seen,
        max(data_get_time) OVER departure AS last_seen
    FROM offers
    WINDOW departure AS (PARTITION BY {DEPARTURE_KEY_SQL})
    QUALIFY row_number() OVER (PARTITION BY {DEPARTURE_KEY_SQL} ORDER BY {RANK_ORDER_SQL}) = 1
)
"""

RANK_FEATURES_SQL = f"""
WITH {OFFERS_SQL}
SELECT offer_id, flight_type, type_priority, depart_hhmm, in_window, time_priority, price_num
FROM offers
"""

FULL_RANKING_SQL = f"""
WITH {OFFERS_SQL}
SELECT row_number() OVER (ORDER BY {RANK_ORDER_SQL}) AS place, offer_id, flight_type, in_window, price_num
FROM offers
"""

BEST_PER_DEPARTURE_SQL = f"""
WITH {DEDUPLICATED_OFFERS_SQL}
SELECT {DEPARTURE_KEY_SQL}, offer_id, flight_type, price_num, airline_name, flight_no, transit_city, price,
    n_offers
FROM kept
"""

BEST_PER_NORMALIZED_DEPARTURE_SQL = f"""
WITH {OFFERS_SQL},
stripped AS (
    SELECT *, {strip("departure_city")} AS from_city, {strip("arrival_city")} AS to_city
    FROM offers
),
normalized AS (
    SELECT {to_code("from_city")} AS from_code, {to_code("to_city")} AS to_code,
        date_folder[1:10] AS flight_day, {to_ascii("depart_hhmm")} AS depart_hhmm,
        offer_id, flight_type, price_num, type_priority
    FROM stripped
)
SELECT * EXCLUDE (type_priority), count(*) OVER departure AS n_offers
FROM normalized
WHERE from_code <> '' AND to_code <> '' AND flight_day <> '' AND depart_hhmm <> ''
WINDOW departure AS (PARTITION BY from_code, to_code, flight_day, depart_hhmm)
QUALIFY row_number() OVER (departure ORDER BY type_priority, price_num, offer_id) = 1
"""

CHEAPEST_BY_ROUTE_AND_FOLDER_SQL = f"""
WITH {OFFERS_SQL}
SELECT departure_city, arrival_city, date_folder, offer_id, price_num, flight_no, airline_name,
    departure_time, transit_city, count(*) OVER route_date AS n_offers
FROM offers
WINDOW route_date AS (PARTITION BY departure_city, arrival_city, date_folder)
QUALIFY row_number() OVER (route_date ORDER BY price_num, offer_id) = 1
"""
