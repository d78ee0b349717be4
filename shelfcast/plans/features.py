"""Feature jobs of the forecast, over each store's active products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features as X
from shelfcast.operators.models import with_split
from shelfcast.operators.ranking import store_anchors
from shelfcast.plans.cleaning import analysis_ledger, cleaned_rows
from shelfcast.plans.ranking import ledger_from_table
from shelfcast.session import stage_by_store
from shelfcast.sources.tables import read_table


@dataclass
class ForecastInputs:
    """The shared intermediate tables of one ledger's forecast."""

    key: str
    clean: DataFrame
    anchors: DataFrame
    active: DataFrame
    history: DataFrame

    def features(self, persist: bool = False) -> DataFrame:
        """The feature rows; with ``persist`` they are written once, partitioned by store, to the
        shared checkpoint folder, which both model stages and the scoring read per store."""
        out = X.sales_features(self.history, self.active, self.anchors, self.key)
        return stage_by_store(out, "features") if persist else out


def inputs_from_ledger(clean: DataFrame, key: str = "product") -> ForecastInputs:
    """Anchors (over every dated line), active products and their history.

    The cleaned ledger feeds the anchors, the active list, the history and the product
    profile, so it is kept after its first evaluation instead of re-parsed for each.
    """
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    anchors = store_anchors(clean)
    active = X.active_products(clean, anchors, key)
    return ForecastInputs(key, clean, anchors, active, X.active_history(clean, active, key))


def product_inputs(spark: SparkSession, data_dir: str) -> ForecastInputs:
    return inputs_from_ledger(analysis_ledger(spark, data_dir), "product")


def sku_inputs(spark: SparkSession, data_dir: str) -> ForecastInputs:
    return inputs_from_ledger(ledger_from_table(spark, data_dir), "sku")


def _recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products with their stores' anchors, without keeping or deduplicating the ledger."""
    return X.recent_products(cleaned_rows(spark, data_dir))


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir).drop("anchor_ts")


def active_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_inputs(spark, data_dir).history.select(
        "line_id", "store_code", "product", "sale_ts", "memo", "qty")


def active_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = product_inputs(spark, data_dir)
    return X.active_row_count(read_table(spark, data_dir, "stores"), inputs.history)


def days_since_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.days_to_anchor(_recent(spark, data_dir))


def recency_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.recency_weeks(X.days_to_anchor(_recent(spark, data_dir)))


def encode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.encode_products(_recent(spark, data_dir))


def first_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.first_product_name(product_inputs(spark, data_dir).history)


def historical_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.historical_max(product_inputs(spark, data_dir).history)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.calendar_features(analysis_ledger(spark, data_dir)).select("line_id", "sale_ts", "week",
                                                                "month")


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = product_inputs(spark, data_dir)
    return X.rolling_frames(inputs.history, inputs.anchors)


def rolling_qty_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frames(spark, data_dir).select("line_id", "store_code", "product", "qty_sum_4")


def rolling_qty_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frames(spark, data_dir).select("line_id", "store_code", "product", "qty_avg_4")


def next_sale_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frames(spark, data_dir).select("line_id", "store_code", "product", "label")


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_inputs(spark, data_dir).features()


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each active line is held out: a fixed hash of seed 42 and the line id."""
    lines = product_inputs(spark, data_dir).history.select("line_id", "store_code")
    return with_split(lines).select("line_id", "store_code", "is_test")
