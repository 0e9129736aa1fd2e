import pytest
from pyspark.errors import PySparkException

from fleetlife.errors import InputError
from fleetlife.schema import CYCLES_SCHEMA, TRUTH_SCHEMA
from fleetlife.sources.outputs import JobOutput
from fleetlife.sources.tables import read_stream, read_table
from fleetlife.storage import create_temp_dir
from tests.support import session_settings, write_files, write_rows


def test_failed_run_is_not_published_and_rerun_replaces_all_tables(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    with pytest.raises(InputError, match="no finished output"):
        output.read("a")
    with output.publish() as version:
        version.write_all(a=spark.range(1), b=spark.range(1))

    with pytest.raises(PySparkException), output.publish() as version:
        version.write("a", spark.range(2))
        version.write("b", spark.range(2).selectExpr("1 div (id - id) as id"))
    assert (output.read("a").count(), output.read("b").count()) == (1, 1)

    with output.publish() as version:
        version.write("a", spark.range(3))
    assert output.read("a").count() == 3
    assert not output.latest().has("b")
    obsolete_paths = {
        path.removeprefix(f"{tmp_path}/") for path in output.obsolete_paths()
    }
    assert {
        "a/version=1",
        "b/version=1",
        "a/version=2",
        "_versions/000000002.started",
    } <= obsolete_paths
    assert not any("3" in path for path in obsolete_paths)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_read_error_identifies_missing_table_missing_columns_or_invalid_file(
    spark, tmp_path, read
):
    with pytest.raises(InputError, match="not found: .*absent"):
        read(spark, f"{tmp_path}/absent", CYCLES_SCHEMA)
    with pytest.raises(InputError, match="lacks the columns cycle_no, os1"):
        read(
            spark,
            write_rows(tmp_path / "truth.parquet", TRUTH_SCHEMA, []),
            CYCLES_SCHEMA,
        )
    write_files(tmp_path, {"cycles.txt": "1 1 0.5 0.25 90\n"})
    with pytest.raises(InputError, match="cycles.txt cannot be read as Parquet"):
        read(spark, f"{tmp_path}/cycles.txt", CYCLES_SCHEMA)


def test_read_stream_accepts_empty_directory(spark, tmp_path):
    assert read_stream(spark, str(tmp_path), CYCLES_SCHEMA).isStreaming


def test_temp_dirs_are_unique_and_created_under_checkpoint_dir(spark, tmp_path):
    create_temp_dir(spark, "first")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            temp_dirs = {create_temp_dir(spark, "job") for _ in range(2)}
    assert temp_dirs == set(map(str, tmp_path.iterdir()))
    assert len(temp_dirs) == 2
