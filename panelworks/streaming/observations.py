"""Streaming jobs for raw extract lines and observations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
)

from panelworks.functions import rolling, vectors
from panelworks.functions.numeric import snap_to_zero
from panelworks.operators.expansion import (
    EXPANDED_COLUMNS,
    build_panel_candidates,
    with_is_observed,
)
from panelworks.operators.selection import select_reported_changes
from panelworks.operators.skew import skew_safe_join
from panelworks.rules import NOTEBOOK_RULES, PanelRules
from panelworks.sources import extracts
from panelworks.sources.incremental import check_input_digest
from panelworks.streaming.base import StreamJob
from panelworks.workspace import run_concurrently, materialize


class ExtractLoader(StreamJob):
    """Parses CSV lines into typed rows and records each file in a ledger.

    All lines of a file must arrive in the same micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.observations = self.table("observations")
        self.quarantine = self.table("quarantine")
        self.ledger = self.table("ledger")

    def store(self, batch_df, batch_no):
        parsed_df = materialize(extracts.parse_lines(batch_df))
        run_concurrently(
            self.spark,
            lambda: self.observations.append(batch_no, extracts.accepted(parsed_df)),
            lambda: self.quarantine.append(batch_no, extracts.rejected(parsed_df)),
        )
        # Write the ledger last so that it only lists files whose lines are committed.
        self.ledger.append(batch_no, extracts.file_ledger(parsed_df))

    def result(self):
        return self.ledger.read()


class PanelExpander(StreamJob):
    """Maintains the expanded panel. An observed row retracts copied rows for its area and year."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        memberships: DataFrame,
        rules: PanelRules = NOTEBOOK_RULES,
    ):
        super().__init__(spark, folder)
        self.memberships = memberships
        self.rules = rules
        self.panel = self.table(
            "panel", key=["geo", "time_period", "is_copy"], bucket_by="geo"
        )
        check_input_digest(memberships, folder, "memberships")

    def store(self, batch_df, batch_no):
        new_df = materialize(
            build_panel_candidates(batch_df, self.memberships, self.rules)
        )
        df = new_df.withColumn("is_new", lit(True))
        if (stored_df := self.panel.read(before=batch_no, near=new_df)) is not None:
            matched_df = skew_safe_join(
                stored_df, new_df.select("geo").distinct(), ["geo"], "semi"
            )
            df = df.unionByName(matched_df.withColumn("is_new", lit(False)))
        copies_df = with_is_observed(df.filter("is_copy"), df.filter("NOT is_copy"))
        # Insert new copies that have no observed row, and delete stored copies that now have one.
        changes_df = materialize(copies_df.filter("is_new != is_observed"))
        new_copies_df = changes_df.filter("is_new").select(*new_df.columns)
        inserts_df = new_df.filter("NOT is_copy").unionByName(new_copies_df)
        self.panel.replace(
            batch_no, keys=changes_df.filter("NOT is_new"), rows=inserts_df
        )

    def result(self):
        stored_df = self.panel.read()
        return None if stored_df is None else stored_df.select(*EXPANDED_COLUMNS)


class TrendTracker(StreamJob):
    """Maintains each area's rolling means, volatility and slope over its latest rows.

    The state per area is a row count and the five latest rows. A late row either replaces one of
    those or is too old to affect the metrics, so each batch is reduced to the same size before
    the shuffle.
    """

    _KEPT_ROWS = 5

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trends = self.table("trends", key=["geo"], bucket_by="geo")

    def prepare(self, stream_df):
        return select_reported_changes(stream_df)

    def store(self, batch_df, batch_no):
        state_df = materialize(self._states(batch_df))
        if (stored_df := self.trends.read(before=batch_no, near=state_df)) is not None:
            previous_df = skew_safe_join(
                stored_df.select(*state_df.columns),
                state_df.select("geo"),
                ["geo"],
                "semi",
            )
            merged_rows = sort_array(flatten(collect_list("latest")), asc=False)
            state_df = (
                state_df.unionByName(previous_df)
                .groupBy("geo")
                .agg(
                    F.sum("n_rows").alias("n_rows"),
                    F.slice(merged_rows, 1, self._KEPT_ROWS).alias("latest"),
                )
            )
        self.trends.upsert(batch_no, state_df.withColumns(self._measures()))

    def result(self):
        stored_df = self.trends.read()
        return None if stored_df is None else stored_df.drop("latest")

    def _states(self, batch_df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy("geo").orderBy(
            desc("time_period"), desc("row_id")
        )
        collected_rows = collect_list(struct("time_period", "row_id", "obs_value"))
        latest_df = (
            batch_df.withColumn("place", row_number().over(recency_window))
            .filter(col("place") <= self._KEPT_ROWS)
            .groupBy("geo")
            .agg(sort_array(collected_rows, asc=False).alias("latest"))
        )
        return (
            batch_df.groupBy("geo")
            .agg(count("*").alias("n_rows"))
            .join(latest_df, "geo")
        )

    @staticmethod
    def _measures() -> dict[str, Column]:
        values = col("latest.obs_value")
        last_three = F.slice(values, 1, 3)
        mean_3, mean_5 = (
            vectors.total(arr) / size(arr) for arr in (last_three, values)
        )
        sum_sq = vectors.squared_distance(
            last_three, array_repeat(mean_3, size(last_three))
        )
        return {
            "time_period": col("latest.time_period")[0],
            "obs_value": snap_to_zero(values[0]),
            "rolling_mean_3": snap_to_zero(mean_3),
            "rolling_mean_5": snap_to_zero(mean_5),
            "rolling_std_3": snap_to_zero(
                sqrt(sum_sq / greatest(size(last_three) - 1, lit(1)))
            ),
            "slope_3": snap_to_zero(
                rolling.least_squares_slope([get(values, lag) for lag in (2, 1, 0)])
            ),
        }
