"""DuckDB SQL for the final results of the fare monitoring jobs."""

from faresift.plans.offers_sql import OFFERS_SQL

DAILY_ROUTE_LOWS_SQL = f"""
WITH {OFFERS_SQL}
SELECT departure_city, arrival_city, fetch_day, count(*) AS n_offers, min(fare) AS low_fare,
    first(offer_id ORDER BY fare, offer_id) AS offer_id
FROM date_fares
WHERE fetch_day + INTERVAL 48 HOUR <= (SELECT max(data_get_time) FROM date_fares)
GROUP BY ALL
"""

NEW_LOW_ALERTS_SQL = f"""
WITH {OFFERS_SQL}
SELECT offer_id, departure_city, arrival_city, flight_date, data_get_time, fare,
    min(fare) OVER (
        PARTITION BY departure_city, arrival_city, flight_date ORDER BY offer_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
FROM date_fares QUALIFY 10 * fare <= 9 * previous_low
"""
