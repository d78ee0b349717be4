"""Independent SQL statements (DuckDB dialect) for the cleaning jobs, over a view named ``ledger_lines``.

Used by the tests to check the Spark jobs against an independent statement of the rules.
"""

RAW_COLUMNS = ("line_id, store_code, export_file, exported_at, row_no, txn_type, txn_num, txn_line, "
               "date_text, customer, item, memo, qty, sales_price, amount")


def sale_ts_sql(col: str) -> str:
    """The accepted typed-date forms, each matched in full, then parsed; anything else is null."""
    return f"""CASE
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_strptime({col}, '%Y-%m-%d')
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN try_strptime({col}, '%m/%d/%Y')
    END"""


KNOWN_CODE_SQL = """CASE WHEN contains(item, 'TIGIN') THEN 'TIGIN'
      WHEN contains(item, 'TICAR') THEN 'TICAR'
      WHEN contains(item, 'TICHA') THEN 'TICHA' END"""

PRODUCT_SQL = f"""coalesce({KNOWN_CODE_SQL},
      nullif(regexp_extract(item, '[A-Za-z]{{3,5}}\\p{{Nd}}+[A-Za-z]*'), ''), 'N/A')"""

COMPLETE_SQL = ("(qty IS NOT NULL AND NOT isnan(qty) AND sales_price IS NOT NULL AND NOT isnan(sales_price)"
                " AND amount IS NOT NULL AND NOT isnan(amount))")
CREDIT_SQL = "coalesce(contains(lower(memo), 'credit'), false)"
REASON_SQL = f"""CASE WHEN NOT {COMPLETE_SQL} THEN 'incomplete'
      WHEN {CREDIT_SQL} THEN 'credit'
      WHEN ({sale_ts_sql('date_text')}) IS NULL THEN 'bad_date' END"""

LINES_CTE = f"lines AS (SELECT DISTINCT {RAW_COLUMNS} FROM ledger_lines)"
CLEAN_CTE = f"""clean AS (
  SELECT line_id, store_code, export_file, exported_at, row_no, txn_type, txn_num, txn_line,
         sale_ts, customer, item, memo, qty, sales_price, amount, {PRODUCT_SQL} AS product
  FROM (SELECT *, {sale_ts_sql('date_text')} AS sale_ts FROM lines)
  WHERE {COMPLETE_SQL} AND NOT {CREDIT_SQL} AND sale_ts IS NOT NULL)"""
CLEAN_WITH = f"WITH {LINES_CTE},\n{CLEAN_CTE}"

MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
           "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _token_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING}) THEN NULL ELSE {c} END AS {c}"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


READ_RAW_LEDGER = f"""SELECT line_id, store_code, export_file, exported_at, row_no, txn_type, txn_num, txn_line,
  {_token_null('date_text')}, {_token_null('customer')}, {_token_null('item')}, {_token_null('memo')},
  {_nan_null('qty')}, {_nan_null('sales_price')}, {_nan_null('amount')}
FROM ledger_lines"""

PARSE_SALE_DATES = f"WITH {LINES_CTE} SELECT line_id, date_text, {sale_ts_sql('date_text')} AS sale_ts FROM lines"

DROP_INCOMPLETE_LINES = f"WITH {LINES_CTE} SELECT * FROM lines WHERE {COMPLETE_SQL}"

DROP_CREDIT_LINES = f"WITH {LINES_CTE} SELECT * FROM lines WHERE NOT {CREDIT_SQL}"

DROP_UNDATED_LINES = f"""WITH {LINES_CTE}
SELECT * FROM (SELECT *, {sale_ts_sql('date_text')} AS sale_ts FROM lines) WHERE sale_ts IS NOT NULL"""

MATCH_KNOWN_CODE = f"WITH {LINES_CTE} SELECT line_id, item, {KNOWN_CODE_SQL} AS known_code FROM lines"

EXTRACT_PRODUCT_CODE = f"WITH {LINES_CTE} SELECT line_id, item, {PRODUCT_SQL} AS product FROM lines"

CLEAN_LEDGER = f"{CLEAN_WITH}\nSELECT * FROM clean ORDER BY sale_ts, line_id"

SORT_LEDGER_CHRONOLOGICALLY = f"""{CLEAN_WITH}
SELECT line_id, store_code, sale_ts,
       CAST(row_number() OVER (PARTITION BY store_code ORDER BY sale_ts, line_id) AS BIGINT) AS seq
FROM clean"""

DEDUPE_LEDGER_LINES = f"""SELECT {RAW_COLUMNS}, CAST(count(*) AS BIGINT) AS copies
FROM ledger_lines GROUP BY ALL"""

MERGE_LEDGER_CORRECTIONS = f"""WITH {LINES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_code, txn_num, txn_line
                                         ORDER BY exported_at DESC, line_id DESC) AS r,
                  count(*) OVER (PARTITION BY store_code, txn_num, txn_line) AS versions
           FROM lines)
SELECT store_code, txn_num, txn_line, line_id, export_file, exported_at, row_no, txn_type, date_text,
       customer, item, memo, qty, sales_price, amount, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE r = 1"""

LEDGER_REJECTS = f"""WITH {LINES_CTE}
SELECT line_id, store_code, export_file, row_no, reason, date_text, item, memo, qty, sales_price, amount
FROM (SELECT *, {REASON_SQL} AS reason FROM lines) WHERE reason IS NOT NULL"""

LEDGER_QUALITY_REPORT = f"""WITH counted AS (
  SELECT {RAW_COLUMNS}, count(*) AS copies FROM ledger_lines GROUP BY ALL),
tagged AS (SELECT *, {REASON_SQL} AS reason, {PRODUCT_SQL} AS product FROM counted)
SELECT store_code, export_file, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE reason = 'incomplete') AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE reason = 'credit') AS BIGINT) AS credit,
       CAST(count(*) FILTER (WHERE reason = 'bad_date') AS BIGINT) AS bad_date,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE reason IS NULL AND product = 'N/A') AS BIGINT) AS uncoded,
       CAST(min(row_no) AS INTEGER) AS first_row, CAST(max(row_no) AS INTEGER) AS last_row
FROM tagged GROUP BY store_code, export_file"""
