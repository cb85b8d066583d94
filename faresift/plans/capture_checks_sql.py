"""DuckDB reference SQL for the capture data quality checks."""

from faresift.plans.items_sql import PARSED_ITEMS_SQL
from faresift.plans.offers_sql import ITEMS_SQL, SPACE_PATTERN

MISPARSED_TRANSITS_SQL = f"""
WITH {ITEMS_SQL},
stops AS (
    SELECT if(transfer_text LIKE '%转%', '转', '经停') AS word,
        regexp_extract(transfer_text, word || '{SPACE_PATTERN}*([一-龥]+|[A-Za-z]+)', 1) AS written,
        CASE WHEN via_hub THEN '上海'
             ELSE nullif(regexp_extract(transfer_text, '转([一-龥]+)', 1), '') END AS captured_city,
        count(*) AS n_offers
    FROM items WHERE is_offer AND written <> '' GROUP BY ALL
),
resolved AS (
    SELECT *, coalesce(
        (SELECT min(city) FROM city_codes WHERE code = written),
        (SELECT arg_max(city, length(city)) FROM city_codes
         WHERE city <> '' AND starts_with(written, city))) AS likely_city
    FROM stops
)
SELECT written, captured_city, likely_city,
    CASE WHEN word = '经停' THEN 'stopover' WHEN captured_city IS NULL THEN 'unread'
         WHEN captured_city = written AND likely_city <> written THEN 'run_on' END AS fault,
    n_offers
FROM resolved WHERE fault IS NOT NULL
"""

FILTER_LOSSES_SQL = f"""
WITH notes AS (SELECT DISTINCT search_id, item_no, transfer_text FROM item_texts),
offers AS (
    SELECT *, coalesce(transfer_text, '') NOT LIKE '%转%' AS is_direct
    FROM ({PARSED_ITEMS_SQL}) JOIN notes USING (search_id, item_no)
),
eligible AS (
    SELECT *, transit_city IS NOT DISTINCT FROM '上海' AS via_hub FROM offers
    QUALIFY via_hub OR NOT bool_or(via_hub) OVER (PARTITION BY search_id)
),
kept AS (
    SELECT search_id, item_no, true AS is_kept FROM eligible
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY item_no) <= 5
),
per_search AS (
    SELECT search_id, departure_city AS origin, arrival_city AS destination,
        count(*) FILTER (is_direct) AS direct_seen,
        count(*) FILTER (is_direct AND is_kept) AS direct_kept,
        min(price) FILTER (price > 0) AS low_seen,
        min(price) FILTER (price > 0 AND is_kept) AS low_kept
    FROM offers LEFT JOIN kept USING (search_id, item_no) GROUP BY ALL
)
SELECT origin, destination, count(*) AS n_searches,
    count(*) FILTER (direct_seen > 0 AND direct_kept = 0) AS n_lost_direct,
    count(*) FILTER (low_kept IS DISTINCT FROM low_seen) AS n_lost_cheapest,
    avg(low_kept - low_seen) FILTER (low_kept > low_seen) AS mean_extra_cost
FROM per_search GROUP BY ALL
"""
