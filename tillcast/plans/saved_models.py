"""Inference, evaluation and fine-tuning jobs for saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, to_date

from tillcast.incremental.ledger import LEDGER, NIGHTLY_TABLES, NightlyCycle
from tillcast.models.daily_forecasts import forecast_days_ahead, next_day_prediction
from tillcast.models.network import Network, batch_losses
from tillcast.models.network_training import (
    DAILY_SCHEDULE,
    INTRADAY_SCHEDULE,
    fine_tune,
)
from tillcast.models.tree_diagnostics import (
    compute_feature_importance,
    horizon_errors,
    item_errors,
)
from tillcast.models.tree_model import CURVE_SCHEMA, TreeModel
from tillcast.models.tree_training import DAILY_BOOSTING, score_holdout
from tillcast.operators.baking import build_bake_plan, compute_safety_margins
from tillcast.operators.counts import sales_by_item_day
from tillcast.operators.daily_features import (
    DAILY_FEATURES,
    SERIES_DAY_KEY,
    build_daily_training_table,
    build_next_day_table,
    collect_recent_item_days,
)
from tillcast.operators.dictionary import add_item_names
from tillcast.operators.ordering import add_row_numbers, floor_fraction
from tillcast.operators.sequences import (
    INTRADAY_SAMPLE_KEY,
    daily_samples,
    intraday_samples,
    build_next_bins_inputs,
    build_next_day_inputs,
    recent_bins,
)
from tillcast.operators.splits import TRAIN_FRACTION, in_split
from tillcast.operators.till_lines import filter_timestamped_lines
from tillcast.schemas import SHOP_ITEM_KEY
from tillcast.session import create_small_dataframe
from tillcast.sources.folders import materialize, resolve_output_folder
from tillcast.sources.store import Store
from tillcast.sources.tables import read_fact, read_table, read_tables


def saved_trees_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily training table with the saved tree model and return predictions alongside actual sales.

    Returns one row per row of ``strategic_features``, covering both splits. Predictions are neither rounded nor
    clipped. Fails if the model splits on a feature that is missing from the table.
    """
    prediction = _load_saved_trees(spark, data_dir).prediction().alias("prediction")
    return build_daily_training_table(read_fact(spark, data_dir)).select(
        *SERIES_DAY_KEY, "split", "sales", prediction
    )


def saved_trees_item_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's bias and MAE per item.

    Returns one row per item in the holdout. A positive ``bias`` means over-forecasting, and an ``mae`` above
    ``weekly_mean_mae`` means the model underperforms a rolling mean of seven selling days.
    """
    scored_df = score_holdout(
        build_daily_training_table(read_fact(spark, data_dir)),
        _load_saved_trees(spark, data_dir),
    )
    return add_item_names(
        item_errors(scored_df), read_table(spark, data_dir, "item_dictionary")
    )


def saved_trees_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day sales with the saved tree model.

    Returns one row per row of ``next_day_features``, with the item name. ``prediction`` uses the default rolling means,
    while ``aligned_prediction`` uses rolling means that include the latest day.
    """
    model = _load_saved_trees(spark, data_dir)
    features_df = add_item_names(
        build_next_day_table(read_fact(spark, data_dir)),
        read_table(spark, data_dir, "item_dictionary"),
    )
    return features_df.select(
        *SHOP_ITEM_KEY,
        "item",
        "forecast_date",
        next_day_prediction(model).alias("prediction"),
        next_day_prediction(model, aligned=True).alias("aligned_prediction"),
    )


def nightly_forecast_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the nightly cycle and record every forecast alongside actual sales.

    Each date on which uploads landed is a ``run_date``. Each run merges that date's uploads, including corrections,
    into the daily sales, then uses those sales and ``till_lines`` to forecast every shop and item name with at least 14
    selling days. Forecasts are immutable, but their ``actual_sales`` is updated: it is 0 if the shop sold only other
    items that day, and null until the shop has sales for that day.

    Stores sales, invalid lines and the ledger in ``nightly/``. A rerun resumes from the first unfinished date.
    """
    lines_df, files_df = read_tables(spark, data_dir, "till_lines", "till_files")
    store = Store(
        resolve_output_folder(spark, out_dir, "nightly_forecast_ledger") / "nightly",
        NIGHTLY_TABLES,
    )
    cycle = NightlyCycle(
        store, filter_timestamped_lines(lines_df), _load_saved_trees(spark, data_dir)
    )
    for (run_date,) in sorted(
        files_df.select(to_date("landed_at")).dropna().distinct().collect()
    ):
        cycle.run(run_date, files_df)
    return store.read(LEDGER)


def saved_trees_bake_plan(
    spark: SparkSession, data_dir: str, *, service_level: float = 0.9
) -> DataFrame:
    """Convert next-day forecasts into whole units to bake.

    Returns one row per shop and item. ``margin`` is the smallest safety margin that would have met the item's demand on
    ``service_level`` of its holdout days. Forecasts use aligned rolling means to match the holdout features.
    """
    fact_df = read_fact(spark, data_dir)
    model = _load_saved_trees(spark, data_dir)
    prediction = next_day_prediction(model, aligned=True).alias("prediction")
    forecasts_df = build_next_day_table(fact_df).select(
        *SHOP_ITEM_KEY, "forecast_date", prediction
    )
    return build_bake_plan(
        forecasts_df,
        compute_safety_margins(
            score_holdout(build_daily_training_table(fact_df), model), service_level
        ),
    )


def saved_trees_best_round(
    spark: SparkSession, data_dir: str, *, patience: int = DAILY_BOOSTING.patience
) -> DataFrame:
    """Find the saved tree model's best boosting round on the current data.

    Returns one row per round with the errors on both splits, stopping early after ``patience`` rounds without an
    improvement in test error. ``is_best`` marks the earliest minimum.
    """
    model = _load_saved_trees(spark, data_dir)
    curve = model.error_curve(
        build_daily_training_table(read_fact(spark, data_dir)), "sales", "mae", patience
    )
    column_mapping = {"holdout_mae": "test_mae", "holdout_rmse": "test_rmse"}
    return (
        create_small_dataframe(spark, curve, CURVE_SCHEMA)
        .drop("train_rmse")
        .withColumnsRenamed(column_mapping)
    )


def saved_trees_week_ahead(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Produce a recursive multi-day forecast with the saved tree model, for ordering ingredients.

    Returns ``days`` rows per shop and item with at least 14 selling days, starting after that series' last sale. Each
    prediction is fed back as that day's sales when computing the next day's lags and rolling means.
    """
    recent_sales_df = collect_recent_item_days(
        sales_by_item_day(read_fact(spark, data_dir))
    )
    return forecast_days_ahead(
        recent_sales_df, _load_saved_trees(spark, data_dir), days
    )


def saved_trees_horizon_errors(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Backtest ``saved_trees_week_ahead`` at each forecast horizon.

    Holds out and forecasts the last ``days`` dates across all shops. Returns one row per ``days_ahead`` with the bias
    and error. Unlike in the standard holdout, dates ``without_sales`` count as 0, a value never seen in training.
    """
    daily_sales_df = materialize(sales_by_item_day(read_fact(spark, data_dir)))
    return horizon_errors(daily_sales_df, _load_saved_trees(spark, data_dir), days)


def saved_trees_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance for the saved tree model by mean substitution.

    Returns one row per feature: the holdout error when it is replaced by its mean, and the ``mae_increase`` over the
    baseline error. A feature that no longer helps has an increase of 0 or less.
    """
    holdout_df = build_daily_training_table(read_fact(spark, data_dir)).filter(
        in_split("test")
    )
    return compute_feature_importance(holdout_df, _load_saved_trees(spark, data_dir))


def saved_gru_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full sales history with the saved intraday GRU.

    Returns one row per sample of ``tactical_sequences``, with its three forecast totals as ``pred_1`` to ``pred_3``.
    Fails if a tensor of 'intraday_gru' is missing or has the wrong shape.
    """
    return _score_intraday_samples(spark, data_dir, "intraday_gru")


def saved_lstm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full sales history with the saved intraday LSTM.

    Uses the 'intraday_lstm' weights. The samples and schema match ``saved_gru_score``, so the two models can be
    compared sample by sample.
    """
    return _score_intraday_samples(spark, data_dir, "intraday_lstm")


def saved_gru_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's total sales on its next selling day.

    Returns one row per shop with at least thirty selling days. The input to the saved 'daily_gru' is the latest thirty
    daily totals, which span ``first_date`` to ``last_date`` and sum to ``input_sales``.
    """
    scored_df = _load_saved_network(spark, data_dir, "daily_gru").score(
        build_next_day_inputs(read_fact(spark, data_dir))
    )
    return scored_df.withColumn("prediction", get("prediction", 0)).drop("x")


def saved_gru_next_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's next three ten-minute totals.

    Returns one row per shop with at least twelve bins. The input to the saved 'intraday_gru' is the latest twelve,
    returned as ``x``. ``stream_intraday_forecast`` incrementally maintains the same table from raw lines.
    """
    inputs_df = build_next_bins_inputs(recent_bins(read_fact(spark, data_dir)))
    return _load_saved_network(spark, data_dir, "intraday_gru").score_in_columns(
        inputs_df
    )


def saved_gru_validation_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = INTRADAY_SCHEDULE.batch_size
) -> DataFrame:
    """Evaluate the saved intraday GRU on the latest 20% of the samples.

    Returns one row. ``mae``, ``mse`` and ``rmse`` weight all outputs equally. ``batch_mean_mse`` is the mean batch loss
    that a training loop would report, which gives a partial last batch the same weight as a full one.
    """
    network = _load_saved_network(spark, data_dir, "intraday_gru")
    samples_df = materialize(
        intraday_samples(read_fact(spark, data_dir)).select(
            *INTRADAY_SAMPLE_KEY, "x", "y"
        )
    )
    indexed_df, sample_count = add_row_numbers(
        samples_df, ["first_bin", "shop_id"], "position"
    )
    reindexed_df = indexed_df.withColumn(
        "position", col("position") - floor_fraction(sample_count, TRAIN_FRACTION)
    )
    return batch_losses(
        network.score(reindexed_df.filter(col("position") >= 0)), "position", batch_size
    )


def saved_gru_fine_tune(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, updates: int = 5
) -> DataFrame:
    """Fine-tune the saved daily GRU on the current sales history with ``updates`` full-batch Adam steps.

    Each step uses the gradient over all samples, so the result is independent of cluster size. Returns one row with the
    initial loss and one with the loss after each update. Writes ``rnn_weights.parquet``.
    """
    network = _load_saved_network(spark, data_dir, "daily_gru")
    samples_df = daily_samples(read_fact(spark, data_dir))
    tuned_network, loss_history = fine_tune(
        network, samples_df, DAILY_SCHEDULE.rate, updates
    )
    tuned_network.save(resolve_output_folder(spark, out_dir, "saved_gru_fine_tune"))
    return create_small_dataframe(
        spark,
        loss_history,
        "update_no int, samples bigint, loss double, mean_prediction double",
    )


def _load_saved_trees(spark: SparkSession, data_dir: str) -> TreeModel:
    return TreeModel.from_table(
        read_table(spark, data_dir, "saved_trees"), DAILY_FEATURES
    )


def _load_saved_network(spark: SparkSession, data_dir: str, model_name: str) -> Network:
    return Network.from_table(read_table(spark, data_dir, "rnn_weights"), model_name)


def _score_intraday_samples(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    samples_df = intraday_samples(read_fact(spark, data_dir)).select(
        *INTRADAY_SAMPLE_KEY, "x"
    )
    return (
        _load_saved_network(spark, data_dir, model_name)
        .score_in_columns(samples_df)
        .drop("x")
    )
