"""Physical-plan properties the jobs rely on at scale."""

import pytest

from shelfcast.plans import cleaning, features, ranking

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "SinglePartition"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaning.clean_ledger, cleaning.ledger_quality_report,
                                 cleaning.merge_ledger_corrections, ranking.top_products,
                                 ranking.top_k_products, features.sales_features,
                                 cleaning.sort_ledger_chronologically])
def test_no_python_no_single_partition(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert not [b for b in BANNED if b in plan]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed_plan(ranking.quantity_by_product(spark, small_dir))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("export_file" not in s and "customer" not in s for s in scans)


def test_rolling_features_do_not_window_over_lines(spark, small_dir):
    """The only window is over per-partition counts (ordered by partition id), never over lines."""
    plan = executed_plan(features.rolling_qty_mean(spark, small_dir))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert all("_part" in line for line in windows)
