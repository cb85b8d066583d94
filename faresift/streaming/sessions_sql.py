"""DuckDB SQL for sessionizing capture runs."""

SESSIONS_SQL = """
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER run + INTERVAL 300 SECOND AS is_restart
    FROM searches WINDOW run AS (PARTITION BY plan_id ORDER BY fetched_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_restart) OVER run AS session_no
    FROM marked WINDOW run AS (PARTITION BY plan_id ORDER BY fetched_at)
)
SELECT plan_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_searches,
    count(DISTINCT row(origin, destination)) AS n_routes
FROM numbered GROUP BY plan_id, session_no
"""
