"""Skew-resistant window functions over series of any length.

A standard window sorts each series in a single task. That is fine for a series with one row per day, but not for a
shop whose lines make up a third of the table. ``Series.cut_to_fit`` chooses boundaries that range-partition long series
into blocks. Windows are then evaluated per block, and the few rows near a boundary are recomputed in a second, small
window. Results never depend on the choice of boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    explode_outer,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    pmod,
    rand,
    row_number,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillcast.operators.rows import top_n_per_key, with_column_once
from tillcast.schemas import STRING, struct_of
from tillcast.session import get_cpu_bound_partition_count

BLOCK_ROWS_SETTING = "spark.tillcast.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Capping the block count bounds all per-block state. At the cap, blocks grow beyond their target size instead.
MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 8

# A key with less than this fraction of the average rows per task does not cause a straggler.
_SKEW_SHARE_THRESHOLD = 0.25

BLOCK_COLUMN = "_block"

# Helper columns added when rows are repartitioned by block.
LAYOUT_COLUMNS = (BLOCK_COLUMN, "_is_cut")


def block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per block."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def sample_boundary_candidates(rows: DataFrame) -> DataFrame:
    """Sample a few rows per expected block as candidates for block boundaries."""
    is_sampled = col("_draw") < _SAMPLES_PER_BLOCK / block_rows(rows.sparkSession)
    sampled = rows.withColumn("_draw", rand(seed=0)).filter(is_sampled)
    return sampled.withColumn("_pool", pmod(F.hash("_draw"), lit(MAX_BLOCKS)))


@dataclass(frozen=True)
class Series:
    """A window definition partitioned by ``keys`` and sorted by ``order_by``, then ``tie_breakers``.

    The order is ascending with nulls first, and only exact duplicate rows may tie. A row's sort key (its ``place``)
    consists of its ``keys`` and ``order_by`` columns. ``cuts`` holds the block boundaries: the sort keys, cast to
    strings, at which a new block starts.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    tie_breakers: Sequence[str] = ()
    cuts: Sequence[dict[str, str | None]] = ()

    def cut_to_fit(self, rows: DataFrame) -> Series:
        """Return a copy with block boundaries estimated from a bounded sample of ``rows``, in one scan."""
        return self.cut_by(
            sample_boundary_candidates(rows.select(*self._place_columns))
        )

    def cut_by(self, draws: DataFrame) -> Series:
        """Return a copy with block boundaries chosen from the output of ``sample_boundary_candidates``.

        The same sample can be reused for several series. A key is not split if it has fewer rows than two blocks, or
        is small relative to the average rows per task.
        """
        # The sample grows with the table. Downsample random buckets in parallel so that no task processes all of it.
        step = _SAMPLES_PER_BLOCK
        downsampled = top_n_per_key(draws, ["_pool"], ["_draw"], step)
        samples = self.collect_places(
            downsampled.orderBy(*self._place_columns).limit(MAX_BLOCKS * step)
        )
        samples_by_key = [
            list(group)
            for _, group in groupby(
                samples, key=lambda sample: [sample[key] for key in self.keys]
            )
        ]
        skew_threshold = (
            _SKEW_SHARE_THRESHOLD
            * len(samples)
            / get_cpu_bound_partition_count(draws.sparkSession)
        )
        boundaries = [
            sample
            for group in samples_by_key
            if len(group) > skew_threshold
            for sample in group[step : 1 - step : step]
        ]
        return replace(self, cuts=boundaries)

    def ordered_by(self, *prefix_cols: str) -> Series:
        """Return a copy with the same boundaries, for rows grouped by ``prefix_cols``, a prefix of ``order_by``."""
        return replace(self, order_by=prefix_cols, tie_breakers=())

    def with_columns(
        self,
        rows: DataFrame,
        max_offset: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add new window ``columns`` that depend on at most ``max_offset`` preceding or following rows."""
        if not self.cuts:
            return rows.withColumns(columns(self._window()))
        partitioned = rows if BLOCK_COLUMN in rows.columns else self._lay_out(rows)
        block_window = self._window(*LAYOUT_COLUMNS)
        cross_block_window = Window.partitionBy(*self.keys).orderBy(
            BLOCK_COLUMN, "_row"
        )

        def is_near_boundary(distance: int) -> Column:
            return (
                lag(BLOCK_COLUMN, distance).over(block_window).isNull()
                | lead(BLOCK_COLUMN, distance).over(block_window).isNull()
            )

        block_results = partitioned.withColumns(
            {
                **columns(block_window),
                "_at_seam": col("_is_cut") & is_near_boundary(max_offset),
            }
        )
        helper_cols = {
            "_row": row_number().over(block_window),
            "_at_seam": is_near_boundary(max_offset),
            "_seen": is_near_boundary(2 * max_offset),
        }
        # Recompute rows near a boundary in a small window containing only those rows and the rows they depend on.
        boundary_results = (
            partitioned.filter("_is_cut")
            .withColumns(helper_cols)
            .filter("_seen")
            .withColumns(columns(cross_block_window))
        )
        combined = block_results.filter(~col("_at_seam")).unionByName(
            boundary_results.filter("_at_seam").drop("_row", "_seen")
        )
        return combined.drop(*LAYOUT_COLUMNS, "_at_seam")

    def with_running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add a cumulative ``aggregate`` of a non-null ``value``, up to and including the current row.

        ``combine`` merges two partial aggregates: ``F.greatest`` for ``F.max``, addition for ``F.sum``.
        """
        if not self.cuts:
            return rows.withColumn(
                name, aggregate(value).over(_cumulative_frame(self._window(), 0))
            )
        block_totals = (
            self._cut_series_only(rows)
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(aggregate(value).alias("_total"))
        )
        preceding_window = _cumulative_frame(
            Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN), -1
        )
        block_key = struct(*self.keys, BLOCK_COLUMN)
        prefix_totals = block_totals.select(
            block_key.alias("_stretch"),
            aggregate(col("_total")).over(preceding_window).alias("_carried"),
        )

        local_agg = col(name)
        prefix_agg = col("_carried")
        return (
            self.with_block(rows)
            .withColumn(
                name,
                aggregate(value).over(_cumulative_frame(self._window(BLOCK_COLUMN), 0)),
            )
            # Safe to broadcast: at most two rows per block boundary.
            .join(broadcast(prefix_totals), block_key == col("_stretch"), "left")
            .withColumn(
                name,
                when(prefix_agg.isNull(), local_agg).otherwise(
                    combine(prefix_agg, local_agg)
                ),
            )
            .drop(BLOCK_COLUMN, "_stretch", "_carried")
        )

    def join_groups(
        self, rows: DataFrame, groups: DataFrame, *prefix_cols: str
    ) -> DataFrame:
        """Inner-join ``rows`` to ``groups`` on ``keys`` and ``prefix_cols``, a prefix of ``order_by``.

        ``groups`` must be unique on the join keys. Each group row is sorted ahead of its matching rows as a header,
        and its values are forward-filled. The result is in series order and includes ``LAYOUT_COLUMNS`` if there are
        block boundaries, so ``with_columns`` can follow without another shuffle.
        """
        join_keys = [*self.keys, *prefix_cols]
        value_cols = groups.drop(*join_keys).columns
        headers = groups.dropna(subset=join_keys).select(
            *join_keys, struct(*prefix_cols, *value_cols).alias("_group")
        )
        if self.cuts:
            headers = self._repeat_at_cuts(headers, rows, join_keys)
        combined = rows.withColumn("_is_member", lit(True)).unionByName(
            headers, allowMissingColumns=True
        )
        combined, layout_cols = (
            (self._lay_out(combined), LAYOUT_COLUMNS) if self.cuts else (combined, ())
        )

        fill_window = replace(
            self, tie_breakers=[*self.tie_breakers, "_is_member"]
        )._window(*layout_cols)
        filled = combined.withColumn(
            "_group",
            last("_group", ignorenulls=True).over(_cumulative_frame(fill_window, 0)),
        )
        for name in prefix_cols:
            filled = filled.filter(col("_group")[name] == col(name))
        return filled.filter("_is_member").select(
            *rows.columns, *[f"_group.{name}" for name in value_cols], *layout_cols
        )

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add the block index as ``BLOCK_COLUMN``: the number of boundaries at or before the row's sort key.

        The binary search is unrolled into one projection per step so that it supports codegen. A higher-order
        function over an array would be interpreted and twenty times slower.
        """
        rows = rows.withColumns({"_place": self.place(), "_passed": lit(0)})
        block_index = col("_passed")
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.places_literal(
                rows, self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            in_upper_half = when(
                get(midpoints, block_index) <= col("_place"), 1
            ).otherwise(0)
            rows = rows.withColumn(
                "_passed", shiftleft(block_index, 1).bitwiseOR(in_upper_half)
            )
        return with_column_once(rows, BLOCK_COLUMN, block_index).drop(
            "_place", "_passed"
        )

    def may_be_cut(self) -> Column:
        """Return a predicate for series that may be split: each key value is null or appears in some boundary.

        The result is never null, is the same for all rows of a series, and is false if there are no boundaries.
        """
        predicate = lit(bool(self.cuts))
        for key in self.keys:
            key_values = [
                value
                for value in dict.fromkeys(boundary[key] for boundary in self.cuts)
                if value is not None
            ]
            predicate &= col(key).cast("string").isin(key_values) | col(key).isNull()
        return predicate

    def cut_table(self, rows: DataFrame) -> DataFrame:
        """Return a DataFrame with one row per block boundary, using the column types of ``rows``."""
        return rows.sparkSession.tvf.inline(self.places_literal(rows, self.cuts))

    def place(self) -> Column:
        """Return each row's sort key as a struct that compares in series order."""
        return struct(*self._place_columns)

    def collect_places(self, small_df: DataFrame) -> list[dict[str, str | None]]:
        """Collect the sort keys of a bounded number of rows to the driver, as strings to avoid Python conversion."""
        string_keys = small_df.select(
            *[col(name).cast("string") for name in self._place_columns]
        )
        return [row.asDict() for row in string_keys.collect()]

    def places_literal(
        self, rows: DataFrame, sort_keys: Sequence[dict[str, str | None]]
    ) -> Column:
        """Convert collected sort keys to an array literal, using the column types of ``rows``."""
        string_schema = struct_of(**dict.fromkeys(self._place_columns, STRING))
        typed_schema = struct_of(
            **{name: rows.schema[name].dataType for name in self._place_columns}
        )
        return from_json(
            lit(json.dumps(list(sort_keys))), ArrayType(string_schema)
        ).cast(ArrayType(typed_schema))

    @property
    def _place_columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.order_by)

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and block. Filters on ``_is_cut`` cannot be pushed down, so readers share one shuffle."""
        return with_column_once(
            self.with_block(rows).repartition(*self.keys, BLOCK_COLUMN),
            "_is_cut",
            self._is_cut(rows),
        )

    def _cut_series_only(self, rows: DataFrame) -> DataFrame:
        """Return the rows of split series with their block index. A coarse key filter runs before any parsing."""
        return self.with_block(rows.filter(self.may_be_cut())).filter(
            self._is_cut(rows)
        )

    def _repeat_at_cuts(
        self, headers: DataFrame, rows: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Emit each group's header at its start and at every boundary within it, so each of its blocks has a copy."""
        sort_suffix = struct(*[name for name in self.order_by if name not in join_keys])
        # Safe to broadcast: at most one entry per block boundary.
        group_boundaries = broadcast(
            self.cut_table(rows)
            .groupBy(join_keys)
            .agg(collect_list(sort_suffix).alias("_places"))
        )
        suffixes = array_append("_places", lit(None))
        replicated = headers.join(group_boundaries, join_keys, "left").select(
            *headers.columns, explode_outer(suffixes).alias("_finer")
        )
        return replicated.select(*headers.columns, "_finer.*")

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *self.order_by, *self.tie_breakers
        )

    def _is_cut(self, rows: DataFrame) -> Column:
        """Return whether a row's series is split at either boundary of its block."""
        if not self.keys:
            return lit(True)
        key_series = self.ordered_by()
        boundary_keys = key_series.places_literal(rows, self.cuts)
        row_key = key_series.place()
        return row_key.eqNullSafe(
            get(boundary_keys, col(BLOCK_COLUMN) - 1)
        ) | row_key.eqNullSafe(get(boundary_keys, BLOCK_COLUMN))


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
