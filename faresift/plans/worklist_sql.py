"""DuckDB SQL equivalents of the crawl plan expansion queries."""

from faresift.plans.offers_sql import to_code, to_date

_EXPANDED_PLANS_SQL = f"""
checked AS (
    SELECT *, {to_date("begin_date")} AS first_date, {to_date("end_date")} AS last_date,
        CASE WHEN (begin_date <> '' AND first_date IS NULL)
                  OR (end_date <> '' AND last_date IS NULL) THEN 'bad_date'
             WHEN first_date IS NULL AND start_interval = 0 THEN 'no_start'
             WHEN days_interval < 1 THEN 'bad_interval' END AS fault
    FROM crawl_plans
),
dates AS (
    SELECT plan_id, run_date, coalesce(first_date, run_date + start_interval) + days::INT
        AS flight_date
    FROM (SELECT *, unnest(range(0, crawl_days, greatest(days_interval, 1))) AS days
          FROM checked WHERE fault IS NULL)
    WHERE last_date IS NULL OR flight_date <= last_date
),
starts AS (
    SELECT *, unnest(origins) AS origin, generate_subscripts(origins, 1) AS origin_no
    FROM crawl_plans
),
routes AS (
    SELECT * FROM (
        SELECT plan_id, origin, origin_no, unnest(destinations) AS destination,
            generate_subscripts(destinations, 1) AS destination_no, false AS direct_only
        FROM starts
        UNION ALL SELECT plan_id, origin, origin_no, hub_city, 0, true FROM starts
    ) WHERE origin IS NOT NULL AND destination IS NOT NULL
)
"""

ROUTES_SQL = f"""
WITH {_EXPANDED_PLANS_SQL}
SELECT plan_id,
    (row_number() OVER (PARTITION BY plan_id ORDER BY origin_no, direct_only, destination_no))::INT
        AS route_no,
    origin, destination, direct_only
FROM routes
"""

FLIGHT_DATES_SQL = f"""
WITH {_EXPANDED_PLANS_SQL}
SELECT plan_id, flight_date,
    (row_number() OVER (PARTITION BY plan_id ORDER BY flight_date))::INT AS date_no,
    (flight_date - run_date)::INT AS lead_days
FROM dates
"""

VALIDATION_SQL = f"""
WITH {_EXPANDED_PLANS_SQL},
counted AS (
    SELECT plan_id, fault,
        (SELECT count(*) FROM routes WHERE routes.plan_id = checked.plan_id) AS n_routes,
        (SELECT count(*) FROM dates WHERE dates.plan_id = checked.plan_id) AS n_dates
    FROM checked
)
SELECT plan_id,
    CASE WHEN fault IS NOT NULL THEN fault WHEN n_routes = 0 THEN 'no_routes'
         WHEN n_dates = 0 THEN 'no_dates' ELSE 'ok' END AS status,
    n_routes, n_dates, n_routes * n_dates AS n_searches
FROM counted
"""

PENDING_SEARCHES_SQL = f"""
WITH {_EXPANDED_PLANS_SQL},
planned AS (
    SELECT DISTINCT plan_id, origin, destination, flight_date, run_date,
        flight_date || '/' || run_date || '/' || origin || '-' || destination || '.csv' AS file_path
    FROM routes JOIN dates USING (plan_id)
)
SELECT *, 'oneway-' || {to_code("origin")} || '-' || {to_code("destination")}
    || '?depdate=' || flight_date AS search_key
FROM planned ANTI JOIN lake_files USING (file_path)
"""
