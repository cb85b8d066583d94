"""DuckDB SQL equivalents of the fare comparison queries."""

from faresift.plans.offers_sql import OFFERS_SQL, strip

HUB_AND_THROUGH_FARES_SQL = f"""
WITH {OFFERS_SQL},
cheapest AS (
    SELECT *, {strip("arrival_city")} = '上海' AS to_hub FROM date_fares
    WHERE to_hub OR (transit_city LIKE '%上海%' AND transit_city NOT LIKE '%直飞%')
    QUALIFY row_number() OVER (
        PARTITION BY departure_city, flight_date, to_hub ORDER BY fare, offer_id) = 1
)
SELECT departure_city, flight_date, hub.fare AS hub_fare, hub.offer_id AS hub_offer_id,
    through.fare AS through_fare, through.offer_id AS through_offer_id,
    through.arrival_city AS through_city, through.fare - hub.fare AS extra_cost
FROM (SELECT * FROM cheapest WHERE to_hub) hub
FULL JOIN (SELECT * FROM cheapest WHERE NOT to_hub) through USING (departure_city, flight_date)
"""

DIRECT_PREMIUMS_SQL = f"""
WITH {OFFERS_SQL},
lows AS (
    SELECT departure_city, arrival_city, flight_date,
        min(fare) FILTER (flight_type = '直飞') AS direct,
        min(fare) FILTER (flight_type = '上海中转') AS hub,
        min(fare) FILTER (flight_type = '其他中转') AS other
    FROM date_fares GROUP BY ALL
)
SELECT departure_city, arrival_city, min(direct) AS direct_low, min(hub) AS hub_low,
    min(other) AS other_low, count(direct - hub) AS n_dates, avg(direct - hub) AS mean_premium
FROM lows GROUP BY ALL
"""

PARETO_OPTIMAL_OFFERS_SQL = f"""
WITH {OFFERS_SQL},
timed AS (
    SELECT *, regexp_replace(duration, '^([0-9]+)h ([0-9]+)m$', '\\1小时\\2分') AS wording,
        regexp_extract(wording, '^(?:([0-9]{{1,4}})天)?(?:([0-9]{{1,4}})小时)?(?:([0-9]{{1,4}})分)?$',
            ['d', 'h', 'm']) AS part
    FROM date_fares
),
points AS (
    SELECT departure_city, arrival_city, flight_date, fare,
        ('0' || part.d)::INT * 1440 + ('0' || part.h)::INT * 60 + ('0' || part.m)::INT AS minutes,
        min(offer_id) AS offer_id, count(*) AS n_offers
    FROM timed WHERE part.d || part.h || part.m <> '' GROUP BY ALL
)
SELECT * FROM points own WHERE NOT EXISTS (
    SELECT 1 FROM points rival
    WHERE rival.departure_city = own.departure_city AND rival.arrival_city = own.arrival_city
        AND rival.flight_date = own.flight_date
        AND rival.fare <= own.fare AND rival.minutes <= own.minutes
        AND (rival.fare < own.fare OR rival.minutes < own.minutes)
)
"""

AIRLINE_SHARES_SQL = f"""
WITH {OFFERS_SQL},
entries AS (
    SELECT *, nullif({strip("airline_name")}, '') AS airline,
        fare = min(fare) OVER (PARTITION BY departure_city, arrival_city, source_file) AS wins,
        count(DISTINCT source_file) OVER (PARTITION BY departure_city, arrival_city) AS n_all
    FROM route_fares
)
SELECT departure_city, arrival_city, airline, count(DISTINCT source_file) AS n_searches,
    count(DISTINCT source_file) FILTER (wins) AS n_wins, n_wins / min(n_all) AS win_share,
    min(fare) AS low_fare
FROM entries GROUP BY departure_city, arrival_city, airline
"""

FARE_OUTLIERS_SQL = f"""
WITH {OFFERS_SQL},
routes AS (
    SELECT departure_city, arrival_city, median(fare::DOUBLE) AS median_fare
    FROM route_fares GROUP BY ALL HAVING count(*) >= 20
)
SELECT offer_id, departure_city, arrival_city, fare, median_fare, fare / median_fare AS ratio,
    CASE WHEN fare < median_fare THEN 'low' ELSE 'high' END AS side
FROM route_fares JOIN routes USING (departure_city, arrival_city)
WHERE 3 * fare < median_fare OR fare > 3 * median_fare
"""
