"""Live summaries built on streaming aggregations: Spark pre-aggregates each batch map-side and manages the state."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlife.functions.expressions import name_at, prediction_error, utc_date
from fleetlife.operators.columns import missing_as_null, select_readings, stack_columns
from fleetlife.operators.evaluation import cap_rul_and_prediction
from fleetlife.operators.feed import valid_messages
from fleetlife.operators.forecasts import evaluation_points
from fleetlife.operators.histories import (
    deduplicate_cycles,
    last_cycles,
    last_valid_values,
)
from fleetlife.operators.ordering import get_latest_records
from fleetlife.operators.scaling import feature_scales
from fleetlife.operators.segments import join_across_machines
from fleetlife.schema import SELECTED_SENSORS, READINGS
from fleetlife.sources.upserts import hash_bucket
from fleetlife.storage import materialize
from fleetlife.streaming.job import StreamJob


class LastReadingsJob(StreamJob):
    """Maintains each reporting machine's age and last known readings. State is one row per machine.

    A missing reading in a correction does not overwrite the earlier value.
    """

    def __init__(self, feed_df: DataFrame, output_path: str) -> None:
        super().__init__(feed_df.sparkSession, output_path)
        self._feed = feed_df
        self._board = self._keyed_table("readings", ["unit"])

    def changes(self) -> DataFrame:
        return last_valid_values(
            valid_messages(self._feed), READINGS, order="struct(cycle_no, msg_id)"
        )

    def apply(self, batch_df: DataFrame) -> None:
        self._board.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._board.read()


class DailyDriftJob(StreamJob):
    """Maintains each sensor's mean per UTC event date, and its `drift` from the training mean in units of
    the training standard deviation. A late message updates the date on which it was sent.

    To deduplicate messages with no limit on lateness, their IDs are stored in a table partitioned by
    received date, and each batch reads only the matching partitions. The stream itself is stateless.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        train_df: DataFrame,
        output_path: str,
        sensors: Sequence[str] = SELECTED_SENSORS,
    ) -> None:
        super().__init__(feed_df.sparkSession, output_path)
        self._feed = feed_df
        self._failed = train_df
        self._sensors = sensors
        self._seen = self._keyed_table(
            "seen", ["msg_id"], bucket="unix_date(received_day)"
        )
        self._days = self._keyed_table("drift", ["sent_day", "sensor"])

    @cached_property
    def _scale_per_sensor(self) -> DataFrame:
        cycles_df = deduplicate_cycles(select_readings(self._failed, self._sensors))
        return materialize(
            feature_scales(cycles_df, self._sensors).withColumnRenamed(
                "feature", "sensor"
            )
        )

    def changes(self) -> DataFrame:
        date_columns = {
            "sent_day": utc_date("sent_at"),
            "received_day": utc_date("received_at"),
        }
        messages_df = (
            valid_messages(self._feed)
            .withColumns(date_columns)
            .filter("sent_day is not null")
        )
        return messages_df.select("msg_id", *date_columns, *self._sensors)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the daily aggregates, then the message IDs. On replay, rows written at this `step` are skipped."""
        step = self._seen.last_write()
        new_df = materialize(batch_df.dropDuplicates(["msg_id"]))
        if step:
            new_df = materialize(
                new_df.join(
                    self._seen.read(only=_select_message_ids(new_df)),
                    "msg_id",
                    "left_anti",
                )
            )
        values_df = stack_columns(new_df, self._sensors, keep=["sent_day"]).filter(
            "value is not null"
        )
        sums_df = values_df.groupBy(
            "sent_day", name_at(self._sensors, "column_no").alias("sensor")
        ).agg(F.count("*").alias("n_values"), F.sum("value").alias("total"))
        if self._days.exists():
            existing_df = self._days.read().select(
                "sent_day", "sensor", F.struct("n_values", "total", "step").alias("old")
            )
            pending_df = sums_df.join(
                existing_df, ["sent_day", "sensor"], "left"
            ).filter(f"old.step is distinct from {step}")
            sums_df = pending_df.selectExpr(
                "sent_day",
                "sensor",
                "n_values + nvl(old.n_values, 0) n_values",
                "total + nvl(old.total, 0) total",
            )
        drift_exprs = (
            "total / n_values as mean_value",
            "try_divide(mean_value - mean, scale) as drift",
        )
        with_baseline_df = sums_df.join(F.broadcast(self._scale_per_sensor), "sensor")
        self._days.upsert(
            with_baseline_df.selectExpr(
                *sums_df.columns, *drift_exprs, f"{step}L as step"
            )
        )
        self._seen.upsert(_select_message_ids(new_df))

    def result(self) -> DataFrame:
        return self._days.read().drop("total", "step")


def _select_message_ids(messages_df: DataFrame) -> DataFrame:
    return messages_df.select("msg_id", "received_day")


class FailureLifetimesJob(StreamJob):
    """Maintains the lifetime of every machine with a failure notice, updating it when late cycles arrive.

    Notices and telemetry are unioned and aggregated to avoid a stream-stream join, so state is one row
    per machine, not one per message.
    """

    def __init__(
        self,
        notices_df: DataFrame,
        feed_df: DataFrame,
        history_df: DataFrame,
        output_path: str,
    ) -> None:
        super().__init__(feed_df.sparkSession, output_path)
        self._notices = notices_df
        self._feed = feed_df
        self._history = history_df
        self._lifetimes = self._keyed_table("lifetimes", ["unit"])

    @cached_property
    def _stored_ages(self) -> DataFrame:
        return materialize(last_cycles(self._history, "stored_age"))

    def changes(self) -> DataFrame:
        notices_df = self._notices.filter("unit is not null")
        cycles_df = valid_messages(self._feed).select("unit", "cycle_no")
        return (
            notices_df.unionByName(cycles_df, allowMissingColumns=True)
            .groupBy("unit")
            .agg(
                F.min("reported_at").alias("first_reported_at"),
                F.size(F.collect_set("notice_id")).cast("long").alias("n_notices"),
                F.max("cycle_no").alias("fed_age"),
            )
            .filter("n_notices > 0")
        )

    def apply(self, batch_df: DataFrame) -> None:
        with_ages_df = batch_df.join(self._stored_ages, "unit", "left")
        lifetime_expr = "greatest(fed_age, stored_age) as lifetime"
        self._lifetimes.upsert(
            with_ages_df.selectExpr(
                "unit", "first_reported_at", "n_notices", lifetime_expr
            )
        )

    def result(self) -> DataFrame:
        return self._lifetimes.read()


class RunMetricsJob(StreamJob):
    """Maintains each run's error metrics as new and updated predictions arrive.

    Evaluation points and current prediction-label pairs are bucketed by machine, with partial error sums per
    bucket and run. Each batch reads only the buckets of its machines and recomputes their sums.
    """

    def __init__(
        self,
        log_df: DataFrame,
        runs_df: DataFrame,
        in_service_df: DataFrame,
        truth_df: DataFrame,
        output_path: str,
    ) -> None:
        super().__init__(log_df.sparkSession, output_path)
        self._log = log_df
        self._caps = runs_df.select("run_id", "rul_cap")
        self._in_service = in_service_df
        self._truth = truth_df
        bucket_expr = hash_bucket(self.spark, "unit")
        self._points = self._keyed_table("points", ["unit"], bucket=bucket_expr)
        self._pairs = self._keyed_table(
            "pairs", ["run_id", "unit"], newest_by="forecast_id", bucket=bucket_expr
        )
        self._sums = self._keyed_table("sums", ["run_id", "part"])
        self._metrics = self._keyed_table("metrics", ["run_id"])

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        if not self._points.exists():
            self._points.replace(evaluation_points(self._in_service, self._truth))
        return super().start(trigger_interval)

    def changes(self) -> DataFrame:
        return missing_as_null(self._log, ["prediction"])

    def apply(self, batch_df: DataFrame) -> None:
        predictions_df = get_latest_records(
            batch_df, ["run_id", "unit", "cycle_no"], "forecast_id"
        )
        changed_df = self._pairs.upsert(
            predictions_df.join(self._points.read(near=batch_df), ["unit", "cycle_no"])
        )
        with_caps_df = join_across_machines(
            self._pairs.read(near=changed_df), self._caps, ["run_id"]
        )
        pairs_df = cap_rul_and_prediction(with_caps_df, F.col("rul_cap"))
        error = prediction_error()
        aggs = {
            "n": F.count(error),
            "signed": F.sum(error),
            "absolute": F.sum(F.abs(error)),
            "square": F.sum(error**2),
        }
        by_bucket = pairs_df.groupBy(
            "run_id", F.expr(self._pairs.rule().bucket).alias("part")
        )
        self._sums.upsert(
            by_bucket.agg(*(expr.alias(name) for name, expr in aggs.items()))
        )

        totals_df = (
            self._sums.read()
            .groupBy("run_id")
            .agg(*(F.sum(name).alias(name) for name in aggs))
        )
        metric_exprs = (
            "n as n_scored",
            "sqrt(square / n) as rmse",
            "absolute / n as mae",
            "signed / n as bias",
        )
        # Overwrite the table: an updated prediction can invalidate a run's only valid pair, which must delete its row.
        self._metrics.replace(
            totals_df.filter("n > 0").selectExpr("run_id", *metric_exprs)
        )

    def result(self) -> DataFrame:
        return self._metrics.read()
