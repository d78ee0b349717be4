"""End-to-end jobs. Each job takes a session and the folder holding the input tables
(``ledger_lines``, ``sku_lines``, ``stores``, ``forecast_requests``, one Parquet table each)
and returns a DataFrame; jobs that also write take output paths as arguments."""
