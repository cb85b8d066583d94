"""DuckDB reference queries for two-ticket itineraries."""

from faresift.plans.offers_sql import CODED_OFFERS_SQL

SELF_TRANSFERS_SQL = f"""
WITH {CODED_OFFERS_SQL}
SELECT inbound.from_code, onward.to_code, inbound.flight_date, inbound.offer_id AS first_offer_id,
    onward.offer_id AS second_offer_id, inbound.fare + onward.fare AS total_fare,
    date_diff('minute', inbound.lands, onward.leaves)::INT AS wait_minutes
FROM (SELECT * FROM legs JOIN hub ON to_code = code AND from_code <> code) inbound
JOIN (SELECT * FROM legs JOIN hub ON from_code = code AND to_code <> code) onward
    ON onward.leaves BETWEEN inbound.lands + INTERVAL 2 HOUR AND inbound.lands + INTERVAL 24 HOUR
WHERE inbound.from_code <> onward.to_code AND total_fare IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY inbound.from_code, onward.to_code, inbound.flight_date
    ORDER BY total_fare, wait_minutes, first_offer_id, second_offer_id) = 1
"""

RETURN_TRIPS_SQL = f"""
WITH {CODED_OFFERS_SQL},
lows AS (
    SELECT from_code, to_code, flight_date, min(fare) AS fare
    FROM coded WHERE fare IS NOT NULL AND from_code <> to_code GROUP BY ALL
)
SELECT there.from_code, there.to_code, there.flight_date AS out_date, back.flight_date AS back_date,
    there.fare AS out_fare, back.fare AS back_fare, there.fare + back.fare AS total_fare,
    count(*) OVER trip AS n_return_dates
FROM lows there JOIN lows back ON back.from_code = there.to_code AND back.to_code = there.from_code
WHERE back.flight_date - there.flight_date BETWEEN 2 AND 14
WINDOW trip AS (PARTITION BY there.from_code, there.to_code, there.flight_date)
QUALIFY row_number() OVER (trip ORDER BY back.fare, back.flight_date) = 1
"""
