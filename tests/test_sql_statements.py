"""Each job against an independent SQL statement of its result, run by DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from shelfcast.plans import cleaning, cleaning_sql, features, features_sql, forecast, forecast_sql, insight, insight_sql
from shelfcast.plans import ranking, ranking_sql

CASES = {
    "read_raw_ledger": (cleaning.read_raw_ledger, cleaning_sql.READ_RAW_LEDGER),
    "parse_sale_dates": (cleaning.parse_sale_dates, cleaning_sql.PARSE_SALE_DATES),
    "drop_incomplete_lines": (cleaning.drop_incomplete_lines, cleaning_sql.DROP_INCOMPLETE_LINES),
    "drop_credit_lines": (cleaning.drop_credit_lines, cleaning_sql.DROP_CREDIT_LINES),
    "drop_undated_lines": (cleaning.drop_undated_lines, cleaning_sql.DROP_UNDATED_LINES),
    "match_known_code": (cleaning.match_known_code, cleaning_sql.MATCH_KNOWN_CODE),
    "extract_product_code": (cleaning.extract_product_code, cleaning_sql.EXTRACT_PRODUCT_CODE),
    "sort_ledger_chronologically": (cleaning.sort_ledger_chronologically,
                                    cleaning_sql.SORT_LEDGER_CHRONOLOGICALLY),
    "clean_ledger": (cleaning.clean_ledger, cleaning_sql.CLEAN_LEDGER),
    "dedupe_ledger_lines": (cleaning.dedupe_ledger_lines, cleaning_sql.DEDUPE_LEDGER_LINES),
    "merge_ledger_corrections": (cleaning.merge_ledger_corrections, cleaning_sql.MERGE_LEDGER_CORRECTIONS),
    "ledger_rejects": (cleaning.ledger_rejects, cleaning_sql.LEDGER_REJECTS),
    "ledger_quality_report": (cleaning.ledger_quality_report, cleaning_sql.LEDGER_QUALITY_REPORT),
    "ledger_from_table": (ranking.ledger_from_table, ranking_sql.LEDGER_FROM_TABLE),
    "anchor_date": (ranking.anchor_date, ranking_sql.ANCHOR_DATE),
    "trailing_six_months": (ranking.trailing_six_months, ranking_sql.TRAILING_SIX_MONTHS),
    "quantity_by_product": (ranking.quantity_by_product, ranking_sql.QUANTITY_BY_PRODUCT),
    "top_k_products": (ranking.top_k_products, ranking_sql.TOP_K_PRODUCTS),
    "product_names": (ranking.product_names, ranking_sql.PRODUCT_NAMES),
    "top_products": (ranking.top_products, ranking_sql.TOP_PRODUCTS),
    "chain_top_products": (ranking.chain_top_products, ranking_sql.CHAIN_TOP_PRODUCTS),
    "top_products_by_sku": (ranking.top_products_by_sku, ranking_sql.TOP_PRODUCTS_BY_SKU),
    "product_memo_variants": (ranking.product_memo_variants, ranking_sql.PRODUCT_MEMO_VARIANTS),
    "store_week_sales": (ranking.store_week_sales, ranking_sql.STORE_WEEK_SALES),
    "products_bought_together": (insight.products_bought_together, insight_sql.PRODUCTS_BOUGHT_TOGETHER),
    "restated_sales": (insight.restated_sales, insight_sql.RESTATED_SALES),
    "replay_requests": (insight.replay_requests, insight_sql.REPLAY_REQUESTS),
    "audit_date_order": (insight.audit_date_order, insight_sql.AUDIT_DATE_ORDER),
    "suspected_stockouts": (insight.suspected_stockouts, insight_sql.SUSPECTED_STOCKOUTS),
    "assortment_gaps": (insight.assortment_gaps, insight_sql.ASSORTMENT_GAPS),
    "active_products": (features.active_products, features_sql.ACTIVE_PRODUCTS),
    "active_history": (features.active_history, features_sql.ACTIVE_HISTORY),
    "active_row_count": (features.active_row_count, features_sql.ACTIVE_ROW_COUNT),
    "days_since_last_sale": (features.days_since_last_sale, features_sql.DAYS_SINCE_LAST_SALE),
    "rolling_qty_sum": (features.rolling_qty_sum, features_sql.ROLLING_QTY_SUM),
    "rolling_qty_mean": (features.rolling_qty_mean, features_sql.ROLLING_QTY_MEAN),
    "next_sale_label": (features.next_sale_label, features_sql.NEXT_SALE_LABEL),
    "calendar_features": (features.calendar_features, features_sql.CALENDAR_FEATURES),
    "recency_weeks": (features.recency_weeks, features_sql.RECENCY_WEEKS),
    "encode_products": (features.encode_products, features_sql.ENCODE_PRODUCTS),
    "first_product_name": (features.first_product_name, features_sql.FIRST_PRODUCT_NAME),
    "historical_max": (features.historical_max, features_sql.HISTORICAL_MAX),
    "sales_features": (features.sales_features, features_sql.SALES_FEATURES),
    "split_train_test": (features.split_train_test, features_sql.SPLIT_TRAIN_TEST),
    "select_store": (forecast.select_store, forecast_sql.SELECT_STORE),
    "monday_calendar": (forecast.monday_calendar, forecast_sql.MONDAY_CALENDAR),
}
TABLES = ["ledger_lines", "sku_lines", "stores", "forecast_requests"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, want = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == Counter(tuple(_norm(v) for v in r) for r in want)
