from datetime import date

from fleetlife.plans import updates
from fleetlife.plans.backtest import run_backtest
from fleetlife.queries import feed_sql
from fleetlife.queries.catalog import Catalog
from fleetlife.queries.shared_sql import rolling_features_sql
from fleetlife.schema import DEFAULT_FEATURES, FAILURE_NOTICES_SCHEMA, FEED_SCHEMA
from fleetlife.sources.outputs import JobOutput
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    to_sorted_tuples,
    write_rows,
)

MID_MARCH = date(2025, 3, 16)


def test_incremental_merge_writes_only_changed_rows(spark, tiny_tables, tmp_path):
    history_path = f"{tiny_tables}/test_cycles.parquet"
    output_path = tmp_path / "output"
    n_rows = updates.merge_feed(
        spark, history_path, f"{tiny_tables}/cycle_feed.parquet", str(output_path)
    ).count()
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (output_path / "history").rglob("*.parquet")
    }
    feed_path = write_rows(
        tmp_path / "late.parquet",
        FEED_SCHEMA,
        [(2**62, 7, 10**9), *read_rows(tiny_tables, "cycle_feed")[:9]],
    )
    assert (
        updates.merge_feed(spark, history_path, feed_path, str(output_path)).count()
        == n_rows + 1
    )
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    new_files = set((output_path / "history").rglob("*.parquet")) - set(original_mtimes)
    assert to_sorted_tuples(
        spark.read.parquet(*map(str, new_files)), "msg_id", "change_kind"
    ) == [(2**62, "inserted")]


def test_backtest_estimates_are_unaffected_by_later_messages(
    spark, tiny_tables, tmp_path
):
    catalog = Catalog(spark, tiny_tables)
    output = JobOutput(spark, str(tmp_path / "output"))
    early_messages = [
        message
        for message in read_rows(tiny_tables, "cycle_feed")
        if message["received_at"].date() <= MID_MARCH
    ]

    def compute_estimates(feed_path):
        input_paths = (
            catalog.path("test_cycles"),
            feed_path,
            catalog.path("failure_notices"),
        )
        return run_backtest(
            spark, catalog.boosted_model(), *input_paths, output.location
        )

    early_estimates = compute_estimates(
        write_rows(tmp_path / "early.parquet", FEED_SCHEMA, early_messages)
    )
    all_estimates = compute_estimates(catalog.path("cycle_feed"))
    assert (
        to_sorted_tuples(early_estimates.drop("rul"))
        == to_sorted_tuples(
            all_estimates.filter(all_estimates.as_of_day <= MID_MARCH).drop("rul")
        )
        != []
    )
    assert output.read("estimates").columns == [
        *all_estimates.columns,
        *DEFAULT_FEATURES.names,
    ]
    overall_metrics, *daily_metrics = to_sorted_tuples(
        output.read("metrics"), "as_of_day", "n_scored"
    )
    assert (
        overall_metrics == (None, all_estimates.dropna().count())
        and sum(n for _, n in daily_metrics) == overall_metrics[1]
    )


def test_incremental_feature_refresh_matches_full_recompute(
    spark, awkward_tables, tmp_path
):
    history_path = f"{awkward_tables}/test_cycles.parquet"
    feed_path = f"{awkward_tables}/cycle_feed.parquet"
    early_feed_path = write_rows(
        tmp_path / "early.parquet",
        FEED_SCHEMA,
        read_rows(awkward_tables, "cycle_feed")[:80],
    )
    output_path = str(tmp_path / "output")
    for snapshot_path in (early_feed_path, feed_path, feed_path):
        updates.refresh_features(spark, history_path, snapshot_path, output_path)
    expected = run_sql(
        awkward_tables,
        f"SELECT * FROM {rolling_features_sql(f'({feed_sql.MERGED_HISTORY})')}",
    )
    assert_same_rows(updates.feature_table(spark, output_path).read(), expected)


def test_relabelling_replaces_rows_only_for_affected_machines(
    spark, awkward_tables, tmp_path
):
    history_path = f"{awkward_tables}/test_cycles.parquet"
    feed_path = f"{awkward_tables}/cycle_feed.parquet"
    notices = read_rows(awkward_tables, "failure_notices")
    output_path = str(tmp_path / "output")
    empty_feed_path = write_rows(tmp_path / "none.parquet", FEED_SCHEMA, [])
    updates.label_failures(
        spark,
        history_path,
        empty_feed_path,
        f"{awkward_tables}/failure_notices.parquet",
        output_path,
    )
    replayed_notices = [notice for notice in notices if notice["unit"] in (7, 11)]
    updates.label_failures(
        spark,
        history_path,
        feed_path,
        write_rows(tmp_path / "n.parquet", FAILURE_NOTICES_SCHEMA, replayed_notices),
        output_path,
    )
    expected = run_sql(awkward_tables, feed_sql.LABELLED_FAILURES)
    assert_same_rows(updates.failure_table(spark, output_path).read(), expected)
