"""DuckDB SQL equivalent of the missing-value imputation query."""

from faresift.plans.gaps import TRIP_KEY, IMPUTED_COLUMNS
from faresift.plans.offers_sql import OFFERS_SQL, strip

_TRIP_KEY_SQL = ", ".join(TRIP_KEY)
_MAJORITY_JOINS_SQL = " ".join(f"""LEFT JOIN (
        SELECT {_TRIP_KEY_SQL}, {name} AS usual_{name} FROM flight_offers GROUP BY {_TRIP_KEY_SQL}, {name}
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY {_TRIP_KEY_SQL})
    ) USING ({_TRIP_KEY_SQL})""" for name in IMPUTED_COLUMNS)
_IMPUTED_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, usual_{name}) AS {name}" for name in IMPUTED_COLUMNS
)
_IMPUTED_COUNT_SQL = " + ".join(
    f"({name} IS NULL AND usual_{name} IS NOT NULL)::INT" for name in IMPUTED_COLUMNS
)

IMPUTED_OFFERS_SQL = f"""
WITH {OFFERS_SQL},
filled AS (
    SELECT offer_id, {_IMPUTED_COLUMNS_SQL}, {_IMPUTED_COUNT_SQL} AS n_filled, flight_type AS type_before, arrival_city
    FROM offers {_MAJORITY_JOINS_SQL}
)
SELECT * EXCLUDE (arrival_city),
    CASE WHEN transit_city IS NULL OR {strip("transit_city")} = '' OR transit_city LIKE '%直飞%'
              OR {strip("arrival_city")} = '上海' THEN '直飞'
         WHEN transit_city LIKE '%上海%' THEN '上海中转' ELSE '其他中转' END AS type_after
FROM filled
"""
