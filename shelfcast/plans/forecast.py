"""Forecast jobs: per-store model fits, scoring, the Monday forecast, requests and evaluation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as E
from shelfcast.operators import forecast as FC
from shelfcast.operators import models as M
from shelfcast.operators import serving as S
from shelfcast.operators.features import encode_products
from shelfcast.operators.sizing import measured
from shelfcast.plans.cleaning import analysis_ledger
from shelfcast.plans.features import ForecastInputs, inputs_from_ledger, product_inputs, sku_inputs
from shelfcast.session import stage_by_store
from shelfcast.sources.files import write_forecast
from shelfcast.sources.tables import read_table

FORECAST_WEEKS = 4


def next_weeks_calendar(anchors: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Per store, the Mondays of the ``weeks`` x 7 days after its anchor's date."""
    day = F.to_date("anchor_ts")
    cal = anchors.select("store_code", F.explode(FC.mondays(F.date_add(day, 1),
                                                            F.date_add(day, 7 * weeks)))
                         .alias("forecast_date"))
    return FC.with_week_month(cal)


def calendar_for(spark: SparkSession, inputs: ForecastInputs, start_date: str | None,
                 end_date: str | None) -> DataFrame:
    """The requested range's Mondays, or each store's next four weeks when no range is given."""
    if start_date is None and end_date is None:
        return next_weeks_calendar(inputs.anchors)
    return FC.monday_calendar(spark, start_date, end_date)


class FittedForecast:
    """Scored features and per-store models of one ledger, fitted once and reused."""

    def __init__(self, inputs: ForecastInputs, settings: M.TreeSettings = M.TreeSettings(),
                 models: dict[str, M.StoreModels] | None = None, index: DataFrame | None = None):
        """Fits both models per store, or reuses ``models`` with the product ``index`` they were trained on."""
        self.inputs = inputs
        self.features = inputs.features(persist=True)
        if index is not None:
            self.features = M.with_saved_index(self.features, index, inputs.key)
        self.models = M.fit_sell_classifiers(self.features, settings) if models is None else models
        self.scored = stage_by_store(M.score_sell_probability(self.features, self.models), "scores")
        if models is None:
            M.fit_quantity_regressors(self.scored, self.models, settings)

    @classmethod
    def from_saved(cls, inputs: ForecastInputs, model_dir: str) -> "FittedForecast":
        """Scores with models saved by :func:`train_store_models` instead of refitting."""
        models, index = M.load_models(inputs.clean.sparkSession, model_dir)
        return cls(inputs, models=models, index=index)

    def forecast(self, calendar: DataFrame) -> DataFrame:
        return FC.forecast_from_scored(self.scored, self.inputs.history, calendar,
                                       M.quantity_estimator(self.models), self.inputs.key)


def score_sell_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active line's probability of selling, from its store's classifier."""
    inputs = product_inputs(spark, data_dir)
    features = inputs.features(persist=True)
    models = M.fit_sell_classifiers(features)
    return M.score_sell_probability(features, models).select(
        "line_id", "store_code", "product", "sell_prob")


def predict_quantity(spark: SparkSession, data_dir: str, start_date: str | None = None,
                     end_date: str | None = None) -> DataFrame:
    """The regressor's raw estimate for each Monday and candidate product."""
    fitted = FittedForecast(product_inputs(spark, data_dir))
    scored, history = fitted.scored, fitted.inputs.history
    best = FC.best_candidate_line(FC.filter_candidates(scored))
    grid = FC.forecast_grid(FC.product_frames(history, best),
                            calendar_for(spark, fitted.inputs, start_date, end_date))
    return M.quantity_estimator(fitted.models)(grid).select(
        "store_code", "forecast_date", "product", "raw_qty")


def forecast_sales(spark: SparkSession, data_dir: str, start_date: str | None = None,
                   end_date: str | None = None, csv_path: str | None = None,
                   json_path: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Per store, a quantity for each Monday of the range and each product likely to sell.

    Without a range, each store is forecast for the four weeks after its last sale. With
    ``csv_path`` the rows are also written as CSV and JSON records.
    """
    inputs = product_inputs(spark, data_dir)
    fitted = (FittedForecast.from_saved(inputs, model_dir) if model_dir is not None
              else FittedForecast(inputs))
    out = fitted.forecast(calendar_for(spark, fitted.inputs, start_date, end_date))
    if csv_path is not None or json_path is not None:
        write_forecast(out, csv_path, json_path)
    return out


def forecast_by_sku(spark: SparkSession, data_dir: str, start_date: str | None = None,
                    end_date: str | None = None, csv_path: str | None = None,
                    json_path: str | None = None) -> DataFrame:
    """The same two-stage forecast over the typed SKU table, keyed on the integer SKU."""
    fitted = FittedForecast(sku_inputs(spark, data_dir))
    out = fitted.forecast(calendar_for(spark, fitted.inputs, start_date, end_date))
    if csv_path is not None or json_path is not None:
        write_forecast(out, csv_path, json_path)
    return out


def train_store_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fits each store's two models once and saves them; returns what was saved where."""
    from shelfcast.session import work_dir

    fitted = FittedForecast(product_inputs(spark, data_dir))
    path = model_dir or work_dir(spark, "store-models")
    saved = M.save_models(fitted.models, encode_products(fitted.inputs.active), path)
    return spark.createDataFrame(saved, "store_code string, model string, path string, train_lines bigint")


def monday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Mondays each forecast request covers, with ISO week and month."""
    return FC.request_calendar(read_table(spark, data_dir, "forecast_requests")).select(
        "request_id", "forecast_date", "week", "month")


def select_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_store(read_table(spark, data_dir, "forecast_requests"),
                          read_table(spark, data_dir, "stores"))


def forecast_store(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                   fitted: FittedForecast | None = None) -> DataFrame:
    """Every forecast request served from its store's models, on the request's Mondays.

    Each store that a request asks for has its models fitted once (or loaded from ``model_dir``, or passed in
    already fitted) and every Monday any request asks of it is forecast once; requests share the rows.
    """
    requests = read_table(spark, data_dir, "forecast_requests")
    stores = read_table(spark, data_dir, "stores")
    wanted = S.request_mondays(requests, stores).persist(StorageLevel.MEMORY_AND_DISK)
    if fitted is None:
        asked = measured(wanted.select("store_code").distinct())
        inputs = inputs_from_ledger(analysis_ledger(spark, data_dir).join(asked, "store_code", "left_semi"))
        fitted = (FittedForecast.from_saved(inputs, model_dir) if model_dir is not None
                  else FittedForecast(inputs))
    forecast = fitted.forecast(S.store_calendar(wanted))
    return S.serve_requests(wanted, forecast)


def evaluate_sell_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the classifier's ROC AUC and accuracy on its held-out lines."""
    inputs = product_inputs(spark, data_dir)
    features = inputs.features(persist=True)
    models = M.fit_sell_classifiers(features)
    scored = M.with_split(M.score_sell_probability(features, models))
    return E.classifier_report(scored)


def evaluate_quantity_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the regressor's RMSE and MAE on held-out candidates, and a mean baseline's RMSE."""
    fitted = FittedForecast(product_inputs(spark, data_dir))
    cands = M.with_split(FC.filter_candidates(fitted.scored))
    predicted = M.quantity_estimator(fitted.models)(cands).withColumnRenamed("raw_qty", "prediction")
    means = spark.createDataFrame(
        [(s, float(m.train_mean_qty)) for s, m in fitted.models.items() if m.regressor is not None],
        "store_code string, train_mean_qty double")
    return E.regressor_report(predicted, measured(means))


def forecast_backtest(spark: SparkSession, data_dir: str, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Accuracy of the forecast on each store's last ``weeks`` weeks, held out from the fit.

    Each store's ledger is cut ``weeks`` x 7 days before its last sale; the forecast is fitted
    on the lines up to the cut and made for the Mondays after it. A forecast row is compared
    with the product's actual mean line quantity in the seven days from that Monday (the
    quantity the forecast estimates); rows whose product did not sell that week count as
    misses. Per store: forecast rows, rows with sales, mean absolute and root mean squared
    error over rows with sales, and the mean signed error (bias).
    """
    from shelfcast.operators.features import keyed_lines
    from shelfcast.operators.ranking import store_anchors, with_anchor

    clean = analysis_ledger(spark, data_dir)
    anchors = store_anchors(clean)
    cut = F.col("anchor_ts") - F.expr(f"INTERVAL {7 * int(weeks)} DAYS")
    dated = with_anchor(clean, anchors)
    before = dated.where(F.col("sale_ts") <= cut).drop("anchor_ts")
    after = keyed_lines(dated.where(F.col("sale_ts") > cut).drop("anchor_ts"))
    fitted = FittedForecast(inputs_from_ledger(before))
    forecast = fitted.forecast(next_weeks_calendar(fitted.inputs.anchors, weeks))
    actual = (after.withColumn("forecast_date", F.to_date(F.date_trunc("week", "sale_ts")))
              .groupBy("store_code", "product", "forecast_date").agg(F.avg("qty").alias("actual_qty")))
    compared = forecast.join(actual, ["store_code", "product", "forecast_date"], "left")
    err = F.col("predicted_qty") - F.col("actual_qty")
    return compared.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.count("actual_qty").alias("rows_with_sales"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"))
