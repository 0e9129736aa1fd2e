"""Idempotent batch jobs that update stored tables from the message feed."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import feed as messages
from fleetlife.operators.labels import label_cycles, with_capped_rul
from fleetlife.operators.rolling import rolling_features
from fleetlife.schema import (
    CYCLES_SCHEMA,
    DEFAULT_FEATURES,
    FAILURE_NOTICES_SCHEMA,
    FEED_SCHEMA,
    RUL_CAP,
    FeatureSpec,
)
from fleetlife.session import SEGMENT_CYCLES, run_concurrently
from fleetlife.sources.tables import read_table
from fleetlife.sources.upserts import UpsertRule, UpsertTable, hash_bucket
from fleetlife.storage import cached, materialize


def merge_feed(
    spark: SparkSession, history_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Upsert valid messages into `<output_path>/history` and invalid ones into `<output_path>/quarantine`.

    The first run merges the feed with the table at `history_path`, which is never modified. Later runs read
    only the affected buckets and write only the changed rows. Merging a feed twice, or in batches in any
    order, produces the same tables. Returns the merged history.
    """
    feed = read_table(spark, feed_path, FEED_SCHEMA)
    # Bucket by unit and segment to distribute long histories across buckets.
    bucket = hash_bucket(
        spark, "unit", f"cycle_no div {SEGMENT_CYCLES.in_session(spark)}"
    )
    merged = UpsertTable(
        spark,
        f"{output_path}/history",
        UpsertRule(["unit", "cycle_no"], "msg_id", bucket=bucket),
    )
    quarantine = UpsertTable(spark, f"{output_path}/quarantine", UpsertRule(["msg_id"]))

    def merge() -> None:
        if merged.exists():
            latest_messages = materialize(
                messages.newest_per_cycle(messages.valid_messages(feed))
            )
            merged.upsert(
                messages.further_changes(
                    merged.read(only=latest_messages.select("unit", "cycle_no")),
                    latest_messages,
                )
            )
        else:
            merged.replace(
                messages.merge_messages(
                    read_table(spark, history_path, CYCLES_SCHEMA), feed
                )
            )

    run_concurrently(
        spark, merge, lambda: quarantine.upsert(messages.invalid_messages(feed))
    )
    return merged.read()


def feature_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table maintained by `refresh_features`."""
    return UpsertTable(spark, location, UpsertRule(["unit", "cycle_no"]))


def refresh_features(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    output_path: str,
    features: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Upsert only the rows affected by the feed into the rolling-feature table, and return them.

    The feed must contain all messages received since the history was written. If no table exists at
    `output_path`, it is first built from the history.
    """
    history = read_table(spark, history_path, CYCLES_SCHEMA)
    feed = read_table(spark, feed_path, FEED_SCHEMA)
    table = feature_table(spark, output_path)

    def build_if_missing() -> None:
        if not table.exists():
            table.replace(rolling_features(history, features).drop("last_cycle"))

    _, changed = run_concurrently(
        spark,
        build_if_missing,
        lambda: messages.changed_features(history, feed, features),
    )
    return table.upsert(changed)


def failure_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table maintained by `label_failures`."""
    return UpsertTable(spark, location, UpsertRule(["unit"]))


def label_failures(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    notices_path: str,
    output_path: str,
    cap: int | None = RUL_CAP,
) -> DataFrame:
    """Label the merged histories of machines that failed in service, then upsert and return the rows.

    They are stored in a separate table because the training fleet uses the same unit numbers for other machines.
    Each run replaces all rows of the machines it labels.
    """
    histories = messages.failed_histories(
        read_table(spark, history_path, CYCLES_SCHEMA),
        read_table(spark, feed_path, FEED_SCHEMA),
        read_table(spark, notices_path, FAILURE_NOTICES_SCHEMA),
    )
    with cached(histories):
        labelled = with_capped_rul(label_cycles(histories).drop("lifetime"), cap)
        return failure_table(spark, output_path).upsert(labelled)
