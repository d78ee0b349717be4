"""Independent SQL statements (DuckDB dialect) for the reports on the ledger."""

from shelfcast.plans.cleaning_sql import CLEAN_WITH

PRODUCTS_BOUGHT_TOGETHER = f"""{CLEAN_WITH},
held AS (SELECT DISTINCT store_code, txn_num, product FROM clean WHERE qty > 0 AND product <> 'N/A' AND txn_num IS NOT NULL),
baskets AS (SELECT store_code, count(DISTINCT txn_num) AS n FROM held GROUP BY store_code),
own AS (SELECT store_code, product, count(*) AS n FROM held GROUP BY store_code, product),
pairs AS (SELECT a.store_code, a.product AS product_a, b.product AS product_b, count(*) AS n
  FROM held a JOIN held b ON a.store_code = b.store_code AND a.txn_num = b.txn_num AND a.product < b.product
  GROUP BY ALL)
SELECT p.store_code, product_a, product_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
  CAST(p.n AS DOUBLE) * baskets.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN own a ON a.store_code = p.store_code AND a.product = product_a
JOIN own b ON b.store_code = p.store_code AND b.product = product_b JOIN baskets ON baskets.store_code = p.store_code"""

RESTATED_SALES = f"""{CLEAN_WITH},
numbered AS (SELECT line_id,
    row_number() OVER (PARTITION BY store_code, txn_num, txn_line ORDER BY exported_at, line_id) AS oldest,
    row_number() OVER (PARTITION BY store_code, txn_num, txn_line ORDER BY exported_at DESC, line_id DESC) AS newest
  FROM lines)
SELECT store_code, CAST(date_trunc('month', sale_ts) AS DATE) AS month_start, product,
  coalesce(sum(qty) FILTER (oldest = 1), 0.0) AS first_qty, coalesce(sum(qty) FILTER (newest = 1), 0.0) AS latest_qty,
  round(coalesce(sum(amount) FILTER (oldest = 1), 0.0), 2) AS first_amount,
  round(coalesce(sum(amount) FILTER (newest = 1), 0.0), 2) AS latest_amount
FROM clean JOIN numbered USING (line_id) WHERE oldest = 1 OR newest = 1 GROUP BY ALL"""

REPLAY_REQUESTS = f"""{CLEAN_WITH},
asked AS (SELECT row_number() OVER () AS row_id, r.request_id, r.submitted_at, coalesce(s.store_code, d.store_code) AS store_code
  FROM forecast_requests r LEFT JOIN stores s ON r.option = s.store_code
  LEFT JOIN (SELECT store_code FROM stores WHERE is_default) d ON true),
known AS (SELECT row_id, count(*) AS known_lines, max(sale_ts) AS anchor_ts
  FROM asked JOIN clean USING (store_code) WHERE exported_at <= submitted_at AND sale_ts <= submitted_at GROUP BY row_id),
counted AS (SELECT row_id,
    count(DISTINCT product) FILTER (product <> 'N/A' AND exported_at <= submitted_at AND sale_ts <= submitted_at
                                    AND sale_ts >= anchor_ts - INTERVAL 28 DAYS) AS active_products,
    count(*) FILTER (sale_ts <= anchor_ts AND exported_at > submitted_at) AS missing_lines
  FROM asked JOIN known USING (row_id) JOIN clean USING (store_code) GROUP BY row_id)
SELECT request_id, store_code, coalesce(known_lines, 0) AS known_lines, anchor_ts,
  coalesce(active_products, 0) AS active_products, coalesce(missing_lines, 0) AS missing_lines
FROM asked LEFT JOIN known USING (row_id) LEFT JOIN counted USING (row_id)"""

AUDIT_DATE_ORDER = """WITH slashed AS (
  SELECT DISTINCT line_id, store_code, export_file, CAST(exported_at AS DATE) AS day,
    CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) AS m, CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS d
  FROM ledger_lines WHERE regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
fits AS (SELECT *, coalesce(m <= day, false) AS mf, coalesce(d <= day, false) AS df FROM slashed)
SELECT store_code, export_file, count(*) FILTER (mf AND NOT df) AS month_first, count(*) FILTER (df AND NOT mf) AS day_first,
  count(*) FILTER (mf AND df) AS undecided, count(*) FILTER (df AND NOT mf AND m IS NOT NULL) AS misdated,
  count(*) FILTER (df AND NOT mf) > count(*) FILTER (mf AND NOT df) AS looks_day_first
FROM fits WHERE mf OR df GROUP BY ALL"""

SUSPECTED_STOCKOUTS = f"""{CLEAN_WITH},
trading AS (SELECT store_code, CAST(sale_ts AS DATE) AS day FROM clean GROUP BY ALL),
sold AS (SELECT store_code, product, CAST(sale_ts AS DATE) AS day, sum(qty) AS qty FROM clean
  WHERE qty > 0 AND product <> 'N/A' GROUP BY ALL),
own AS (SELECT store_code, product, min(day) AS first, count(*) AS sale_days, sum(qty) AS total FROM sold GROUP BY ALL),
spans AS (SELECT own.*, (SELECT count(*) FROM trading t WHERE t.store_code = own.store_code AND t.day >= own.first) AS span FROM own),
gaps AS (SELECT store_code, product, day, lead(day) OVER (PARTITION BY store_code, product ORDER BY day) AS next FROM sold),
pauses AS (SELECT g.store_code, g.product, min(t.day) AS first_day, max(t.day) AS last_day, count(*) AS pause_days, next IS NULL AS is_open
  FROM gaps g JOIN trading t ON t.store_code = g.store_code AND t.day > g.day AND (g.next IS NULL OR t.day < g.next)
  GROUP BY g.store_code, g.product, g.day, g.next),
scored AS (SELECT *, pow(1 - CAST(sale_days AS DOUBLE) / span, pause_days) AS chance, pause_days * total / span AS missed_qty
  FROM pauses JOIN spans USING (store_code, product))
SELECT store_code, product, first_day, last_day, pause_days, chance, missed_qty, is_open FROM scored WHERE chance < 0.001"""

ASSORTMENT_GAPS = f"""{CLEAN_WITH},
since AS (SELECT max(sale_ts) - INTERVAL 6 MONTHS AS start FROM clean),
recent AS (SELECT c.* FROM clean c, since WHERE sale_ts >= start AND product <> 'N/A'),
stores_lines AS (SELECT store_code, count(*) AS n FROM recent GROUP BY ALL),
held AS (SELECT store_code, product, sum(qty) AS qty FROM recent GROUP BY ALL),
chain AS (SELECT product, count(*) AS other_stores, sum(qty) AS other_qty, sum(n) AS other_lines
  FROM held JOIN stores_lines USING (store_code) GROUP BY product)
SELECT s.store_code, c.product, other_stores, other_qty, other_qty * s.n / other_lines AS expected_qty,
  EXISTS (SELECT 1 FROM clean b, since WHERE b.store_code = s.store_code AND b.product = c.product AND b.sale_ts < start) AS sold_before
FROM stores_lines s CROSS JOIN chain c
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.store_code = s.store_code AND h.product = c.product)"""
