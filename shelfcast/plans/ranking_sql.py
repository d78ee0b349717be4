"""Independent SQL statements (DuckDB dialect) for the best-seller jobs, over ``ledger_lines`` and ``sku_lines``."""

from shelfcast.plans.cleaning_sql import CLEAN_WITH

ANCHORS_CTE = """anchors AS (SELECT store_code, max(sale_ts) AS anchor_ts, count(*) AS lines
  FROM clean GROUP BY store_code)"""
WINDOW_CTE = """win AS (SELECT c.* FROM clean c JOIN anchors a USING (store_code)
  WHERE c.sale_ts >= a.anchor_ts - INTERVAL 6 MONTH)"""
TOTALS_CTE = """totals AS (SELECT store_code, product, coalesce(sum(qty), 0.0) AS total_qty
  FROM win WHERE product <> 'N/A' GROUP BY store_code, product)"""
TOPK_CTE = """topk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_code
  ORDER BY total_qty DESC, product ASC) AS rank FROM totals) WHERE rank <= 10)"""

ANCHOR_DATE = f"{CLEAN_WITH},\n{ANCHORS_CTE}\nSELECT store_code, anchor_ts, CAST(lines AS BIGINT) AS lines FROM anchors"

TRAILING_SIX_MONTHS = f"""{CLEAN_WITH},\n{ANCHORS_CTE},\n{WINDOW_CTE}
SELECT line_id, store_code, sale_ts, product, memo, qty FROM win"""

QUANTITY_BY_PRODUCT = f"""{CLEAN_WITH}
SELECT store_code, product, coalesce(sum(qty), 0.0) AS total_qty, CAST(count(*) AS BIGINT) AS lines
FROM clean WHERE product <> 'N/A' GROUP BY store_code, product"""

TOP_K_PRODUCTS = f"""{CLEAN_WITH},\n{ANCHORS_CTE},\n{WINDOW_CTE},\n{TOTALS_CTE},\n{TOPK_CTE}
SELECT store_code, CAST(rank AS INTEGER) AS rank, product, total_qty FROM topk"""

PRODUCT_NAMES = f"""{CLEAN_WITH}
SELECT store_code, product, memo, CAST(count(*) AS BIGINT) AS lines FROM clean
GROUP BY store_code, product, memo"""

TOP_PRODUCTS = f"""{CLEAN_WITH},\n{ANCHORS_CTE},\n{WINDOW_CTE},\n{TOTALS_CTE},\n{TOPK_CTE},
names AS (SELECT DISTINCT store_code, product, memo FROM clean)
SELECT t.store_code, t.product, t.total_qty, n.memo FROM topk t JOIN names n USING (store_code, product)"""

CHAIN_TOP_PRODUCTS = f"""{CLEAN_WITH},
anchor AS (SELECT max(sale_ts) AS anchor_ts FROM clean),
totals AS (SELECT product, coalesce(sum(qty), 0.0) AS total_qty FROM clean, anchor
  WHERE sale_ts >= anchor_ts - INTERVAL 6 MONTH AND product <> 'N/A' GROUP BY product),
topk AS (SELECT * FROM totals ORDER BY total_qty DESC, product LIMIT 10),
names AS (SELECT DISTINCT product, memo FROM clean)
SELECT t.product, t.total_qty, n.memo FROM topk t JOIN names n USING (product)"""

SKU_LEDGER_CTE = """sku_ledger AS (SELECT line_id, store_code, sale_ts, sku, memo,
  CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty FROM sku_lines WHERE sale_ts IS NOT NULL)"""

LEDGER_FROM_TABLE = f"WITH {SKU_LEDGER_CTE} SELECT * FROM sku_ledger"

TOP_PRODUCTS_BY_SKU = f"""WITH {SKU_LEDGER_CTE},
anchors AS (SELECT store_code, max(sale_ts) AS anchor_ts FROM sku_ledger GROUP BY store_code),
totals AS (SELECT l.store_code, l.sku, coalesce(sum(l.qty), 0.0) AS total_qty
  FROM sku_ledger l JOIN anchors a USING (store_code)
  WHERE l.sale_ts >= a.anchor_ts - INTERVAL 6 MONTH AND l.sku IS NOT NULL GROUP BY l.store_code, l.sku),
topk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_code
  ORDER BY total_qty DESC, sku ASC) AS rank FROM totals) WHERE rank <= 10),
names AS (SELECT DISTINCT store_code, sku, memo FROM sku_ledger)
SELECT t.store_code, t.sku, t.total_qty, n.memo FROM topk t JOIN names n USING (store_code, sku)"""

PRODUCT_MEMO_VARIANTS = f"""{CLEAN_WITH},
names AS (SELECT store_code, product, memo, count(*) AS lines FROM clean WHERE product <> 'N/A'
  GROUP BY store_code, product, memo)
SELECT store_code, product, CAST(count(*) AS BIGINT) AS memo_count, CAST(sum(lines) AS BIGINT) AS lines,
       bool_or(memo IS NULL) AS has_null_memo
FROM names GROUP BY store_code, product HAVING count(*) > 1"""


STORE_WEEK_SALES = f"""{CLEAN_WITH}
SELECT store_code, product, CAST(date_trunc('week', sale_ts) AS DATE) AS week_start,
       coalesce(sum(qty), 0.0) AS total_qty, CAST(count(*) AS BIGINT) AS lines
FROM clean WHERE product <> 'N/A' GROUP BY ALL"""
