"""DuckDB reference SQL for the city code lookup."""

from faresift.plans.offers_sql import to_code

CITY_SPELLINGS_SQL = f"""
WITH spellings AS (
    SELECT departure_city AS spelling FROM flight_offers
    UNION SELECT arrival_city FROM flight_offers
)
SELECT spelling AS city, {to_code("spelling")} AS code,
    CASE WHEN length(spelling) = 3 THEN 'three_characters'
         WHEN spelling IN (SELECT city_codes.city FROM city_codes) THEN 'listed'
         ELSE 'unlisted' END AS rule,
    (SELECT count(*) FROM flight_offers WHERE departure_city = spelling) AS n_departures,
    (SELECT count(*) FROM flight_offers WHERE arrival_city = spelling) AS n_arrivals
FROM spellings WHERE spelling IS NOT NULL
"""
