"""Independent SQL statements (DuckDB dialect) for request handling, over ``forecast_requests`` and ``stores``."""

from shelfcast.plans.cleaning_sql import sale_ts_sql


def mondays_sql(start: str, end: str) -> str:
    """The Mondays from ``start`` to ``end`` (dates), both included, as a list (empty if none)."""
    first = f"({start} + CAST((8 - isodow({start})) % 7 AS INTEGER))"
    return (f"CASE WHEN {start} IS NOT NULL AND {end} IS NOT NULL AND {first} <= {end} "
            f"THEN generate_series(CAST({first} AS TIMESTAMP), CAST({end} AS TIMESTAMP), INTERVAL 7 DAY) "
            f"ELSE [] END")


REQUEST_DAYS_CTE = f"""request_days AS (SELECT request_id,
  CAST(({sale_ts_sql('start_date')}) AS DATE) AS s, CAST(({sale_ts_sql('end_date')}) AS DATE) AS e
  FROM forecast_requests)"""
CALENDAR_CTE = f"""calendar AS (SELECT request_id, CAST(d AS DATE) AS forecast_date,
  CAST(weekofyear(d) AS INTEGER) AS week, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT request_id, unnest({mondays_sql('s', 'e')}) AS d FROM request_days))"""
RESOLVED_CTE = """resolved AS (SELECT r.request_id, r.option, coalesce(s.store_code, d.store_code) AS store_code,
  s.store_code IS NULL AS used_default
  FROM forecast_requests r LEFT JOIN stores s ON r.option = s.store_code
  LEFT JOIN (SELECT store_code FROM stores WHERE is_default) d ON true)"""

MONDAY_CALENDAR = f"WITH {REQUEST_DAYS_CTE},\n{CALENDAR_CTE}\nSELECT * FROM calendar"

SELECT_STORE = f"WITH {RESOLVED_CTE}\nSELECT * FROM resolved"
