"""DuckDB SQL queries for the final state of the stored tables."""

from faresift.plans.offers_sql import ITEMS_SQL
from faresift.plans.ranking_sql import DEPARTURE_KEY_SQL, DEDUPLICATED_OFFERS_SQL

BEST_OFFERS_SQL = f"""
WITH {DEDUPLICATED_OFFERS_SQL}
SELECT {DEPARTURE_KEY_SQL}, offer_id, flight_type, price_num, n_offers AS n_seen, first_seen, last_seen
FROM kept
"""

CURRENT_OFFERS_SQL = f"""
WITH {ITEMS_SQL},
latest AS (
    SELECT * FROM searches
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination, flight_date ORDER BY fetched_at DESC, search_id DESC) = 1
)
SELECT origin, destination, flight_date, item_no, search_id, fetched_at, flight_no, departure_time,
    price
FROM latest JOIN items USING (search_id) WHERE is_offer
"""

MERGED_LAKES_SQL = """
WITH files AS (
    SELECT source_file, regexp_replace(source_file, '^[^/]*/', '') AS target,
        max(data_get_time) AS file_time
    FROM flight_offers GROUP BY ALL
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY target) AS n_versions FROM files
    QUALIFY row_number() OVER (
        PARTITION BY target ORDER BY file_time DESC NULLS LAST, source_file DESC) = 1
)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY offer_id))::INT AS row_no,
    offer_id, source_file, n_versions, flight_no, departure_time, price, data_get_time
FROM flight_offers JOIN winners USING (source_file)
"""
