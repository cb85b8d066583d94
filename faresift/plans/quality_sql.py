"""DuckDB reference queries for the data quality metrics."""

from faresift.plans.offers_sql import OFFERS_SQL, to_ascii
from faresift.plans.ranking_sql import DEDUPLICATED_OFFERS_SQL
from faresift.schema import OFFER_COLUMNS

TRANSIT_VALUE_COUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, transit_city NULLS LAST))::INT AS place,
    transit_city, count(*) AS n_offers, count(*) / (SELECT count(*) FROM flight_offers) AS share
FROM flight_offers GROUP BY transit_city
"""

TYPE_COUNTS_SQL = f"""
WITH {DEDUPLICATED_OFFERS_SQL}
SELECT offers.flight_type, count(*) AS n_offers, count(*) FILTER (offers.in_window) AS n_in_window,
    count(kept.offer_id) AS n_kept, count(*) - count(kept.offer_id) AS n_removed
FROM offers LEFT JOIN kept ON kept.offer_id = offers.offer_id GROUP BY ALL
"""

DAILY_QUALITY_ISSUES_SQL = f"""
WITH {OFFERS_SQL}
SELECT fetch_day, count(*) AS n_offers,
    count(*) FILTER (price IS NULL) AS n_no_price,
    count(*) FILTER (regexp_full_match(price, '0+')) AS n_zero_price,
    count(*) FILTER (NOT regexp_full_match(price, '[0-9]+')) AS n_text_price,
    count(*) FILTER (depart_hhmm IS NULL) AS n_no_time,
    count(*) FILTER ({to_ascii("hour_text")}::INT > 23 OR {to_ascii("minute_text")}::INT > 59)
        AS n_bad_time,
    count(*) FILTER (departure_city IS NULL OR arrival_city IS NULL) AS n_no_city,
    count(*) FILTER (strftime(flight_date, '%Y-%m-%d') <> date_folder[1:10]) AS n_date_mismatch,
    count(*) - count(DISTINCT row({", ".join(OFFER_COLUMNS)})) AS n_repeats
FROM offers GROUP BY ALL
"""
