"""DuckDB SQL for the final results of the streaming ranking jobs."""

from faresift.plans.ranking_sql import (
    DEPARTURE_KEY_SQL,
    DEDUPLICATED_OFFERS_SQL,
    RANK_ORDER_SQL,
)

LIVE_BEST_OFFERS_SQL = f"""
WITH {DEDUPLICATED_OFFERS_SQL}
SELECT {DEPARTURE_KEY_SQL}, offer_id, flight_no, flight_type, price_num FROM kept
"""

LIVE_LEADERBOARD_SQL = f"""
WITH {DEDUPLICATED_OFFERS_SQL}
SELECT (row_number() OVER (ORDER BY {RANK_ORDER_SQL}))::INT AS place, offer_id, {DEPARTURE_KEY_SQL}, flight_type,
    price_num
FROM kept QUALIFY place <= 10
"""
