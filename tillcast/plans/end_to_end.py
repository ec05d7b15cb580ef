"""End-to-end jobs that start from raw input. Rerunning with the same folders skips completed stages.

Each stage reads the persisted output of upstream stages, so resumed and uninterrupted runs follow the same code path.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from tillcast.functions.metrics import mean_absolute_error, mean_squared_error
from tillcast.models.daily_forecasts import forecast_next_day
from tillcast.models.kernels.trees import MAX_ROUNDS
from tillcast.models.network import scored_mse
from tillcast.models.network_training import (
    DAILY_SCHEDULE,
    EPOCHS,
    INTRADAY_SCHEDULE,
    Schedule,
)
from tillcast.models.tree_model import TreeModel
from tillcast.models.tree_training import (
    TreeFit,
    fit_daily_trees,
    fit_intraday_trees,
    score_holdout,
)
from tillcast.operators.daily_features import (
    DAILY_FEATURES,
    SERIES_DAY_KEY,
    build_daily_training_table,
)
from tillcast.operators.dictionary import (
    extend_dictionary,
    add_item_names,
    number_items,
)
from tillcast.operators.enrichment import build_fact
from tillcast.operators.intraday_features import intraday_training_table, line_features
from tillcast.operators.ordering import add_row_numbers
from tillcast.operators.sequences import (
    DAILY_SAMPLE_KEY,
    INTRADAY_SAMPLE_KEY,
    daily_samples,
    intraday_samples,
)
from tillcast.operators.splits import in_split, split_at_random
from tillcast.operators.till_lines import filter_timestamped_lines, with_sale_time
from tillcast.plans.enrichment import quarantine_invalid_timestamps
from tillcast.plans.holidays import holiday_calendar_extract
from tillcast.plans.networks import train_and_save
from tillcast.plans.tills import till_file_ingest
from tillcast.plans.weather import station_choice, weather_backfill
from tillcast.session import run_concurrently
from tillcast.sources.folders import Folder, materialize, resolve_output_folder
from tillcast.sources.stages import StageTracker
from tillcast.sources.tables import locate_table, read_table, read_tables, spread

RAW_INPUTS = ("till_lines", "shops", "weather_hourly", "holidays")
LANDED_INPUTS = ("till_files", "shops", "responses")
SEASON_INPUTS = (*RAW_INPUTS, "sales_history", "item_dictionary", "saved_trees")
TRAINING_TABLES = (
    "sales_fact",
    "item_dictionary",
    "tactical_features",
    "strategic_train",
    "strategic_test",
    "tactical_sequences",
    "strategic_sequences",
)

_MODEL_SCHEMA = """model_name string, train_rows bigint, valid_rows bigint, rounds int, valid_mse double,
    baseline_mse double"""
_PROMOTION_SCHEMA = "current string, saved_mae double, new_mae double, promoted boolean"

log = logging.getLogger(__name__)


def landed_to_sales_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table from landed till files and API responses.

    Stations, weather and holidays all come from the responses, and lines are numbered from 1 in file order. Writes each
    stage's table, ending with ``item_dictionary.parquet`` and ``sales_fact.parquet``, and returns the fact rows.
    """
    run = _PipelineRun(
        data_dir,
        LANDED_INPUTS,
        resolve_output_folder(spark, out_dir, "landed_to_sales_fact"),
    )

    def ingest_and_number_lines() -> DataFrame:
        ingested = till_file_ingest(spark, data_dir, run.out.path)
        return add_row_numbers(ingested, ["file_id", "file_line"], "line_no", start=1)[
            0
        ]

    fact_inputs = run_concurrently(
        spark,
        lambda: run.table("numbered_lines", ingest_and_number_lines),
        lambda: run.table("chosen_stations", station_choice, spark, data_dir),
        lambda: run.table(
            "weather_hourly", weather_backfill, spark, data_dir, run.out.path
        ),
        lambda: run.table(
            "holidays", holiday_calendar_extract, spark, data_dir, run.out.path
        ),
    )
    return run.enrich(*fact_inputs)


def raw_to_training_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training tables for all four forecasting models from raw till lines.

    Writes the fact table, item dictionary, intraday features, daily train and test splits, and intraday and daily
    samples as Parquet. Returns one row per table with row and shop counts read back from the output.
    """
    run = _PipelineRun(
        data_dir,
        RAW_INPUTS,
        resolve_output_folder(spark, out_dir, "raw_to_training_tables"),
    )
    run.training_tables()

    def summarise_table(name: str) -> DataFrame:
        table = run.read(name)
        shop_count = (
            count_distinct("shop_id")
            if "shop_id" in table.columns
            else lit(None).cast("bigint")
        )
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            shop_count.alias("shops"),
        )

    return reduce(DataFrame.unionByName, map(summarise_table, TRAINING_TABLES))


def raw_to_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Train the daily model from raw till lines and forecast next-day sales by item name.

    Writes the fact table, item dictionary, daily features, ``model/`` and ``forecasts.parquet``, and logs the
    holdout error. Returns one row per shop and item with at least 14 selling days, with a null ``prediction`` if there
    were no training rows. A resumed run does not retrain a saved model.
    """
    run = _PipelineRun(
        data_dir,
        RAW_INPUTS,
        resolve_output_folder(spark, out_dir, "raw_to_daily_forecast"),
        max_rounds=max_rounds,
    )
    fact = run.enrich_raw_lines()
    features = run.daily_features(fact)

    def train_and_save_model() -> dict:
        fit = fit_daily_trees(features, max_rounds=max_rounds)
        fit.save(run.out / "model")
        return {"holdout_mae": fit.holdout_error}

    def build_forecasts(has_model: bool) -> DataFrame:
        model = (
            TreeModel.load(run.out / "model")
            if has_model
            else TreeModel(DAILY_FEATURES, [])
        )
        forecasts = add_item_names(
            forecast_next_day(fact, model), run.read("item_dictionary")
        )
        return forecasts.select(
            "shop_id", "item", "item_id", "forecast_date", "last_sales", "prediction"
        )

    holdout_mae = run.stages.run("model", train_and_save_model)["holdout_mae"]
    log.info("holdout mean absolute error: %s", holdout_mae)
    return run.table("forecasts", build_forecasts, holdout_mae is not None)


def raw_to_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_rounds: int = MAX_ROUNDS,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train, evaluate and save all four forecasting models from raw till lines.

    Writes the tables of ``raw_to_training_tables``, trains on them and saves to ``models/<model_name>/``. Returns one
    row per model: training and validation row counts, ``rounds`` (trees kept or epochs run), the reloaded model's
    ``valid_mse`` and the ``baseline_mse`` from predicting the training mean. Without training rows the last three are
    null and no model is saved. A resumed run does not retrain a saved model.
    """
    out = resolve_output_folder(spark, out_dir, "raw_to_saved_models")
    run = _PipelineRun(data_dir, RAW_INPUTS, out, max_rounds=max_rounds, epochs=epochs)
    intraday_features, daily_features, intraday_sequences, daily_sequences = (
        run.training_tables()
    )

    def train_intraday_trees(folder: Folder) -> dict:
        dataset = intraday_training_table(intraday_features)
        return _save_trees_and_report(
            fit_intraday_trees(dataset, max_rounds=max_rounds),
            dataset,
            "target",
            folder,
        )

    def train_daily_trees(folder: Folder) -> dict:
        return _save_trees_and_report(
            fit_daily_trees(daily_features, max_rounds=max_rounds),
            daily_features,
            "sales",
            folder,
        )

    def train_network(
        samples: DataFrame,
        key: Sequence[str],
        name: str,
        schedule: Schedule,
        folder: Folder,
    ) -> dict:
        split_samples = split_at_random(samples.select(*key, "x", "y"), key)
        return _save_network_and_report(
            split_samples, name, replace(schedule, epochs=epochs), folder
        )

    def run_stage(name: str, train: Callable[..., dict], *args) -> dict:
        return {
            "model_name": name,
            **run.stages.run(name, lambda: train(*args, out / f"models/{name}")),
        }

    reports = run_concurrently(
        spark,
        partial(run_stage, "tactical_gbt", train_intraday_trees),
        partial(run_stage, "strategic_gbt", train_daily_trees),
        partial(
            run_stage,
            "tactical_recurrent",
            train_network,
            intraday_sequences,
            INTRADAY_SAMPLE_KEY,
            "intraday_gru",
            INTRADAY_SCHEDULE,
        ),
        partial(
            run_stage,
            "strategic_recurrent",
            train_network,
            daily_sequences,
            DAILY_SAMPLE_KEY,
            "daily_gru",
            DAILY_SCHEDULE,
        ),
    )
    return (out / "model_report.parquet").write_rows(reports, _MODEL_SCHEMA)


def new_season_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Retrain the daily tree model with a new season and promote it only if its MAE is lower than the saved model's.

    Till lines are enriched using the saved item IDs and appended to a copy of ``sales_history``, so series continue
    across seasons. Returns the 'test' rows of the combined table with both models' predictions and errors, and whether
    the new model was ``promoted``. Without training rows there is no new model, and its columns are null.

    Writes ``sales_fact.parquet``, ``item_dictionary.parquet``, ``models/saved/``, ``models/new/`` and
    ``current_model.parquet``, which identifies the active model.
    """
    out = resolve_output_folder(spark, out_dir, "new_season_retrain")
    run = _PipelineRun(data_dir, SEASON_INPUTS, out, max_rounds=max_rounds)
    features = run.daily_features(run.both_seasons())
    saved_model = TreeModel.from_table(
        read_table(spark, data_dir, "saved_trees"), DAILY_FEATURES
    )
    run.stages.run("saved_model", lambda: saved_model.save(out / "models/saved", {}))

    def train() -> bool:
        return bool(
            fit_daily_trees(features, max_rounds=max_rounds)
            .save(out / "models/new")
            .trees
        )

    def score_models() -> DataFrame:
        new_prediction = (
            TreeModel.load(out / "models/new").prediction()
            if run.stages.run("new_model", train)
            else lit(None)
        )
        predictions = saved_model.prediction().alias(
            "saved_prediction"
        ), new_prediction.cast("double").alias("new_prediction")
        return features.filter(in_split("test")).select(
            *SERIES_DAY_KEY, "sales", *predictions
        )

    def select_model(scored: DataFrame) -> dict:
        metrics = [
            mean_absolute_error("sales", f"{name}_prediction").alias(f"{name}_mae")
            for name in ("saved", "new")
        ]
        promoted = (col("new_mae") < col("saved_mae")).eqNullSafe(True)
        decision = (
            scored.agg(*metrics).withColumn("promoted", promoted).first().asDict()
        )
        current = {"current": "new" if decision["promoted"] else "saved"}
        (out / "current_model.parquet").write_rows(
            [current | decision], _PROMOTION_SCHEMA
        )
        return decision

    scored = run.table("comparison", score_models)
    decision = run.stages.run("choice", lambda: select_model(scored))
    metrics = {
        name: lit(decision[name]).cast("double") for name in ("saved_mae", "new_mae")
    }
    return scored.withColumns({**metrics, "promoted": lit(decision["promoted"])})


def _save_trees_and_report(
    fit: TreeFit, dataset: DataFrame, label: str, folder: Folder
) -> dict:
    counts = {"train_rows": fit.train_rows, "valid_rows": fit.holdout_rows}
    if fit.holdout_error is None:
        return counts
    mse = (
        score_holdout(dataset, fit.save(folder))
        .agg(mean_squared_error(label, "prediction"))
        .first()[0]
    )
    return {
        **counts,
        "rounds": fit.best_round,
        "valid_mse": mse,
        "baseline_mse": fit.curve[0]["holdout_rmse"] ** 2,
    }


def _save_network_and_report(
    samples: DataFrame, name: str, schedule: Schedule, folder: Folder
) -> dict:
    train = samples.filter(in_split("train"))
    valid = samples.filter(~in_split("train"))
    counts = {"train_rows": train.count(), "valid_rows": valid.count()}
    if not counts["train_rows"]:
        return counts
    network, _ = train_and_save(samples, name, schedule, folder)
    train_mean = (
        train.select(explode("y").alias("target")).agg(avg("target")).first()[0]
    )
    baseline = valid.withColumn(
        "prediction", array_repeat(lit(train_mean), array_size("y"))
    )
    metrics = {
        "valid_mse": scored_mse(network.in_single_precision().score(valid)),
        "baseline_mse": scored_mse(baseline),
    }
    return {**counts, "rounds": schedule.epochs, **metrics}


class _PipelineRun:
    """A resumable pipeline run: its output folder and the stages shared by the end-to-end jobs."""

    def __init__(self, data_dir: str, inputs: Sequence[str], out: Folder, **settings):
        out.require_apart_from(data_dir)
        self.spark = out.spark
        self.data_dir = data_dir
        self.out = out
        self.stages = StageTracker(
            out,
            [
                [
                    locate_table(self.spark, data_dir, name).signature()
                    for name in inputs
                ],
                settings,
            ],
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.out / f"{name}.parquet").path)

    def table(self, name: str, build: Callable[..., DataFrame], *args) -> DataFrame:
        """Write ``build(*args)`` as a stage, unless already completed, and return the persisted table."""
        self.stages.run(name, lambda: self._write(name, build(*args)))
        return self.read(name)

    def enrich(
        self,
        lines: DataFrame,
        shops: DataFrame,
        weather: DataFrame,
        holidays: DataFrame,
    ) -> DataFrame:
        """Run the item dictionary and fact table stages and return the fact table."""
        dictionary = self.table("item_dictionary", number_items, lines)
        return self.table(
            "sales_fact", build_fact, lines, shops, weather, holidays, dictionary
        )

    def enrich_raw_lines(self) -> DataFrame:
        """Run ``enrich`` on the stored till lines and quarantine those without a valid timestamp."""
        raw, *lookups = read_tables(self.spark, self.data_dir, *RAW_INPUTS)
        if self.stages.is_finished("sales_fact") and self.stages.is_finished(
            "quarantine"
        ):
            return self.read("sales_fact")
        parsed = materialize(with_sale_time(spread(raw)), compact=True)
        fact, _ = run_concurrently(
            self.spark,
            lambda: self.enrich(filter_timestamped_lines(parsed), *lookups),
            lambda: self.stages.run(
                "quarantine", lambda: quarantine_invalid_timestamps(parsed, self.out)
            ),
        )
        return fact

    def training_tables(self) -> list[DataFrame]:
        """Run all training data stages. Return the intraday and daily features, then the intraday and daily samples."""
        fact = self.enrich_raw_lines()
        return run_concurrently(
            self.spark,
            lambda: self.table("tactical_features", line_features, fact),
            lambda: self.daily_features(fact),
            lambda: self.table("tactical_sequences", intraday_samples, fact),
            lambda: self.table("strategic_sequences", daily_samples, fact),
        )

    def both_seasons(self) -> DataFrame:
        """Extend the item dictionary and write historical and new fact rows to separate ``season`` partitions."""
        raw, *lookups, history, saved_items = read_tables(
            self.spark, self.data_dir, *SEASON_INPUTS[:-1]
        )
        if all(
            map(self.stages.is_finished, ("quarantine", "earlier_season", "new_season"))
        ):
            return self.read("sales_fact")

        def write_partition(season: str, fact: DataFrame) -> None:
            (self.out / f"sales_fact.parquet/season={season}").write_parquet(fact)

        parsed, items, _ = run_concurrently(
            self.spark,
            lambda: materialize(with_sale_time(spread(raw)), compact=True),
            lambda: self.table("item_dictionary", extend_dictionary, saved_items, raw),
            lambda: self.stages.run(
                "earlier_season", lambda: write_partition("earlier", history)
            ),
        )
        lines = filter_timestamped_lines(parsed)
        item_ids = items.groupBy("item").agg(F.min("item_id").alias("item_id"))
        run_concurrently(
            self.spark,
            lambda: self.stages.run(
                "new_season",
                lambda: write_partition("new", build_fact(lines, *lookups, item_ids)),
            ),
            lambda: self.stages.run(
                "quarantine", lambda: quarantine_invalid_timestamps(parsed, self.out)
            ),
        )
        return self.read("sales_fact")

    def daily_features(self, fact: DataFrame) -> DataFrame:
        """Run the stage that writes the daily train and test splits, and return their union."""

        def write_splits() -> None:
            dataset = build_daily_training_table(fact)
            for split in ("train", "test"):
                self._write(f"strategic_{split}", dataset.filter(in_split(split)))

        self.stages.run("strategic_features", write_splits)
        return self.read("strategic_train").unionByName(self.read("strategic_test"))

    def _write(self, name: str, df: DataFrame) -> None:
        (self.out / f"{name}.parquet").write_parquet(df)
