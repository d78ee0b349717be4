"""Independent SQL statements (DuckDB dialect) for the forecast features, over ``ledger_lines`` (and ``stores``).

The chain is written once for any product key: ``features_with('product')`` reads the cleaned
ledger, ``features_with('sku')`` the typed SKU table.
"""

from shelfcast.plans.cleaning_sql import CLEAN_WITH
from shelfcast.plans.ranking_sql import ANCHORS_CTE, SKU_LEDGER_CTE

# Frame sums are written out left to right, oldest line first, as the engine adds them.
FRAME_SUM_SQL = """CASE WHEN q3 IS NOT NULL THEN ((q3 + q2) + q1) + q0
      WHEN q2 IS NOT NULL THEN (q2 + q1) + q0
      WHEN q1 IS NOT NULL THEN q1 + q0 ELSE q0 END"""
FRAME_COUNT_SQL = "(1 + CAST(q1 IS NOT NULL AS INTEGER) + CAST(q2 IS NOT NULL AS INTEGER) + CAST(q3 IS NOT NULL AS INTEGER))"


def source_with(key: str) -> str:
    """``clean`` (every dated line, for anchors) and ``keyed`` (lines that can carry features)."""
    if key == "product":
        return f"{CLEAN_WITH},\n{ANCHORS_CTE},\nkeyed AS (SELECT * FROM clean WHERE product <> 'N/A')"
    return (f"WITH {SKU_LEDGER_CTE},\nclean AS (SELECT * FROM sku_ledger),\n{ANCHORS_CTE},\n"
            f"keyed AS (SELECT * FROM clean WHERE {key} IS NOT NULL AND qty IS NOT NULL)")


def features_ctes(key: str = "product") -> dict[str, str]:
    k = key
    return {
        "active": f"""active AS (SELECT c.store_code, c.{k}, max(c.sale_ts) AS last_sale_ts
  FROM keyed c JOIN anchors a USING (store_code)
  GROUP BY c.store_code, c.{k}, a.anchor_ts HAVING max(c.sale_ts) >= a.anchor_ts - INTERVAL 28 DAY)""",
        "history": f"""history AS (SELECT c.* FROM keyed c
  WHERE EXISTS (SELECT 1 FROM active x WHERE x.store_code = c.store_code AND x.{k} = c.{k}))""",
        "days": f"""days AS (SELECT x.store_code, x.{k},
  CAST(floor(date_diff('second', x.last_sale_ts, a.anchor_ts) / 86400) AS INTEGER) AS days_since_last_sale
  FROM active x JOIN anchors a USING (store_code))""",
        "idx": f"""idx AS (SELECT store_code, {k},
  CAST(row_number() OVER (PARTITION BY store_code ORDER BY {k}) - 1 AS INTEGER) AS product_idx FROM active)""",
        "frames": f"""frames AS (SELECT line_id, store_code, {k}, sale_ts, qty,
  {FRAME_SUM_SQL} AS qty_sum_4, ({FRAME_SUM_SQL}) / {FRAME_COUNT_SQL} AS qty_avg_4,
  CAST(coalesce(next_ts <= anchor_ts + INTERVAL 7 DAY, false) AS INTEGER) AS label
  FROM (SELECT h.*, a.anchor_ts, h.qty AS q0, lag(h.qty, 1) OVER o AS q1, lag(h.qty, 2) OVER o AS q2,
               lag(h.qty, 3) OVER o AS q3, lead(h.sale_ts) OVER o AS next_ts
        FROM history h JOIN anchors a USING (store_code)
        WINDOW o AS (PARTITION BY h.store_code, h.{k} ORDER BY h.sale_ts, h.line_id)))""",
        "features": f"""features AS (SELECT f.line_id, f.store_code, f.{k}, f.sale_ts, i.product_idx,
  CAST(weekofyear(f.sale_ts) AS INTEGER) AS week, CAST(month(f.sale_ts) AS INTEGER) AS month,
  d.days_since_last_sale, f.qty_avg_4, f.qty_sum_4, f.label, f.qty
  FROM frames f JOIN idx i USING (store_code, {k}) JOIN days d USING (store_code, {k}))""",
    }


def features_with(key: str = "product", upto: str = "features") -> str:
    ctes = features_ctes(key)
    order = ["active", "history", "days", "idx", "frames", "features"]
    return source_with(key) + ",\n" + ",\n".join(ctes[n] for n in order[: order.index(upto) + 1])


ACTIVE_PRODUCTS = f"{features_with(upto='active')}\nSELECT * FROM active"

ACTIVE_HISTORY = f"""{features_with(upto='history')}
SELECT line_id, store_code, product, sale_ts, memo, qty FROM history"""

ACTIVE_ROW_COUNT = f"""{features_with(upto='history')},
counts AS (SELECT store_code, count(*) AS active_lines, count(DISTINCT product) AS active_products
  FROM history GROUP BY store_code)
SELECT s.store_code, CAST(coalesce(c.active_lines, 0) AS BIGINT) AS active_lines,
       CAST(coalesce(c.active_products, 0) AS BIGINT) AS active_products
FROM stores s LEFT JOIN counts c USING (store_code)"""

DAYS_SINCE_LAST_SALE = f"{features_with(upto='days')}\nSELECT * FROM days"

RECENCY_WEEKS = f"""{features_with(upto='days')}
SELECT store_code, product, days_since_last_sale / 7.0 AS recency_weeks FROM days"""

ENCODE_PRODUCTS = f"{features_with(upto='idx')}\nSELECT * FROM idx"

FIRST_PRODUCT_NAME = f"""{features_with(upto='history')}
SELECT store_code, product, (list(memo ORDER BY sale_ts, line_id))[1] AS product_name
FROM history GROUP BY store_code, product"""

HISTORICAL_MAX = f"""{features_with(upto='history')}
SELECT store_code, product, max(qty) AS max_qty FROM history GROUP BY store_code, product"""

CALENDAR_FEATURES = f"""{CLEAN_WITH}
SELECT line_id, sale_ts, CAST(weekofyear(sale_ts) AS INTEGER) AS week,
       CAST(month(sale_ts) AS INTEGER) AS month FROM clean"""

ROLLING_QTY_SUM = f"{features_with(upto='frames')}\nSELECT line_id, store_code, product, qty_sum_4 FROM frames"

ROLLING_QTY_MEAN = f"{features_with(upto='frames')}\nSELECT line_id, store_code, product, qty_avg_4 FROM frames"

NEXT_SALE_LABEL = f"{features_with(upto='frames')}\nSELECT line_id, store_code, product, label FROM frames"

SALES_FEATURES = f"{features_with()}\nSELECT * FROM features"

TEST_BUCKET_SQL = "CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100"

SPLIT_TRAIN_TEST = f"""{features_with(upto='history')}
SELECT line_id, store_code, {TEST_BUCKET_SQL} < 20 AS is_test FROM history"""
