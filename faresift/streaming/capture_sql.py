"""DuckDB SQL for the final result of the streaming join of items and searches."""

from faresift.plans.offers_sql import ITEMS_SQL

ENRICHED_ITEMS_SQL = f"""
WITH {ITEMS_SQL}
SELECT search_id, item_no, origin, destination, flight_date, read_at,
    date_sub('second', fetched_at, read_at) AS delay_seconds, price
FROM items JOIN searches USING (search_id)
WHERE is_offer AND read_at BETWEEN fetched_at AND fetched_at + INTERVAL 300 SECOND
"""
