"""A ledger of nightly forecasts and the corresponding actual sales."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, to_date

from tillcast.incremental.uploads import DAILY_ITEM_SALES, UPLOAD_TABLES, write_uploads
from tillcast.models.daily_forecasts import next_day_prediction
from tillcast.models.tree_model import TreeModel
from tillcast.operators.counts import collect_recent_counts, sum_counts, units_sold
from tillcast.operators.daily_features import MIN_HISTORY_DAYS, build_next_day_rows
from tillcast.operators.rows import top_n_per_key
from tillcast.schemas import BIGINT, DATE, DOUBLE, STRING, struct_of
from tillcast.sources.folders import materialize
from tillcast.sources.store import Store, Table

_SERIES_KEY = ["shop_id", "item"]
_SERIES_DAY_KEY = [*_SERIES_KEY, "sale_date"]
_SHOP_DAY_KEY = ["shop_id", "forecast_date"]

LEDGER = Table(
    "ledger",
    struct_of(
        run_date=DATE,
        shop_id=BIGINT,
        item=STRING,
        forecast_date=DATE,
        last_sales=BIGINT,
        prediction=DOUBLE,
        actual_sales=BIGINT,
    ),
    key=[*_SHOP_DAY_KEY, "item", "run_date"],
    time="forecast_date",
)
NIGHTLY_TABLES = (*UPLOAD_TABLES, LEDGER)


class NightlyCycle:
    """Runs nightly loads against a store of ``NIGHTLY_TABLES``, using ``lines`` as the timestamped sales history."""

    def __init__(self, store: Store, lines: DataFrame, model: TreeModel):
        self.store, self.model = store, model
        item_lines = lines.filter(col("item").isNotNull())
        self.history = materialize(
            item_lines.groupBy(
                *_SERIES_KEY, to_date("date_time").alias("sale_date")
            ).agg(units_sold())
        )
        # Uploads only add to the history, so older days can never re-enter a series' most recent days.
        latest = top_n_per_key(
            self.history, _SERIES_KEY, [desc("sale_date")], MIN_HISTORY_DAYS
        )
        self.recent_history = materialize(latest.drop("place"))

    def run(self, run_date: date, files: DataFrame) -> None:
        """Apply uploads landed by ``run_date``, forecast, and update actuals for earlier forecasts, all in one load.

        Does nothing if ``run_date`` is on or before the last completed run.
        """
        store = self.store
        if run_date.isoformat() <= store.notes().get("last_run", ""):
            return
        updated_sales = write_uploads(
            store, files.filter(to_date("landed_at") <= run_date)
        )
        unchanged_sales = store.read(DAILY_ITEM_SALES).join(
            updated_sales, _SERIES_DAY_KEY, "left_anti"
        )
        uploaded_sales = (
            unchanged_sales.unionByName(updated_sales)
            .drop("last_sale")
            .dropna(subset="sales")
        )

        affected_entries = store.read(
            LEDGER,
            matching=updated_sales.select(
                "shop_id", col("sale_date").alias("forecast_date")
            ),
        )
        entries = store.stage(
            "entries",
            self._forecasts(uploaded_sales, run_date).unionByName(
                affected_entries.drop("actual_sales")
            ),
        )
        store.write(
            LEDGER,
            _with_actual_sales(entries, self.history.unionByName(uploaded_sales)),
        )
        store.commit(last_run=run_date.isoformat())

    def _forecasts(self, uploaded_sales: DataFrame, run_date: date) -> DataFrame:
        daily_counts = sum_counts(
            self.recent_history.unionByName(uploaded_sales).repartition(*_SERIES_KEY)
        )
        return build_next_day_rows(
            collect_recent_counts(
                daily_counts, _SERIES_KEY, "sale_date", MIN_HISTORY_DAYS
            )
        ).select(
            lit(run_date).alias("run_date"),
            *_SERIES_KEY,
            "forecast_date",
            col("lag_1").cast("bigint").alias("last_sales"),
            next_day_prediction(self.model).alias("prediction"),
        )


def _with_actual_sales(entries: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``actual_sales``, using 0 if the shop sold only other items that day and null if it sold nothing."""
    matching_sales = sales.withColumnRenamed("sale_date", "forecast_date").join(
        entries, _SHOP_DAY_KEY, "left_semi"
    )
    actuals = sum_counts(matching_sales)
    open_days = actuals.select(_SHOP_DAY_KEY).distinct().withColumn("_none", lit(0))
    joined = entries.join(actuals, [*_SHOP_DAY_KEY, "item"], "left").join(
        open_days, _SHOP_DAY_KEY, "left"
    )
    return joined.withColumn("actual_sales", coalesce("sales", "_none"))
