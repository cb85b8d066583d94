"""DuckDB SQL equivalents of the item parsing and per-search offer selection queries."""

from faresift.plans.offers_sql import ITEMS_SQL, SPACE_PATTERN, strip

PARSED_ITEMS_SQL = f"""
WITH {ITEMS_SQL}
SELECT search_id, item_no, flight_no,
    nullif({strip("airline_text")}, '') AS airline_name,
    nullif(array_to_string(tokens[2:], ' '), '') AS aircraft_type,
    origin AS departure_city,
    nullif({strip("depart_airport_text")}, '') AS departure_airport,
    nullif({strip("depart_terminal_text")}, '') AS departure_terminal,
    departure_time,
    destination AS arrival_city,
    nullif({strip("arrive_airport_text")}, '') AS arrival_airport,
    nullif({strip("arrive_terminal_text")}, '') AS arrival_terminal,
    regexp_split_to_array(nullif({strip("arrive_time_text")}, ''), '{SPACE_PATTERN}+')[1] AS arrival_time,
    coalesce(arrive_time_text LIKE '%+1%' OR arrive_time_text LIKE '%次日%'
        OR lower(arrive_time_text) LIKE '%day%', false) AS arrival_next_day,
    nullif({strip("duration_text")}, '') AS duration,
    price,
    CASE WHEN via_hub THEN '上海'
         ELSE nullif(regexp_extract(transfer_text, '转([一-龥]+)', 1), '') END AS transit_city,
    flight_date,
    read_at AS data_get_time
FROM items JOIN searches USING (search_id) WHERE is_offer
"""

HUB_PREFERRED_SQL = """
WITH tiered AS (
    SELECT *, CASE WHEN transit_city = '上海' THEN 1 WHEN transit_city LIKE '%上海%' THEN 2
                   ELSE 3 END AS tier
    FROM flight_offers
),
best_tier AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS n_in_search
    FROM tiered QUALIFY tier = min(tier) OVER (PARTITION BY source_file)
)
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY offer_id))::INT AS place,
    offer_id, tier, n_in_search, flight_no, transit_city, price
FROM best_tier QUALIFY place <= 5
"""

CHEAPEST_PER_SEARCH_SQL = f"""
WITH {ITEMS_SQL},
eligible AS (
    SELECT * FROM items WHERE is_offer
    QUALIFY via_hub OR NOT bool_or(via_hub) OVER (PARTITION BY search_id)
)
SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY price = 0, price, item_no))::INT AS place,
    item_no, via_hub, price
FROM eligible QUALIFY place <= 5
"""

RUN_COUNTS_SQL = f"""
WITH {ITEMS_SQL},
per_search AS (
    SELECT plan_id, search_id, count(item_no) AS seen, count(*) FILTER (is_offer) AS valid,
        count(*) FILTER (is_offer AND via_hub) AS through_hub
    FROM searches LEFT JOIN items USING (search_id) GROUP BY ALL
)
SELECT plan_id, count(*) AS n_searches, sum(seen)::BIGINT AS n_items,
    sum(valid)::BIGINT AS n_offers, sum(through_hub)::BIGINT AS n_hub_offers,
    count(*) FILTER (valid = 0) AS n_empty,
    count(*) FILTER (valid > 0 AND through_hub = 0) AS n_fallback,
    sum(least(5, coalesce(nullif(through_hub, 0), valid)))::BIGINT AS n_kept
FROM per_search GROUP BY ALL
"""
