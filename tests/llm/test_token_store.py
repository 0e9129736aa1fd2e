"""Tests that token IDs round-trip exactly and that the Parquet layout supports selective reads."""

import struct
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetlife.errors import InputError
from fleetlife.llm.token_store import (
    StorageLayout,
    TokenStore,
    ids_checksum,
    write_token_store,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import (
    make_df,
    get_physical_plan,
    read_rows,
    session_settings,
    to_sorted_tuples,
)

SMALL_PAGE_LAYOUT = StorageLayout(
    row_group_bytes=200_000, page_bytes=4_000, page_rows=8
)


@pytest.fixture(scope="module")
def sample_store(spark, tokenizer_path, sample_tables, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("store"))
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    write_token_store(docs, path, tokenizer_path, n_shards=3, layout=SMALL_PAGE_LAYOUT)
    return path


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_rows_round_trip_in_order(
    spark, library, tokenizer_path, tmp_path, spread_out, encoding, stored_as
):
    rows = [
        (None, "no id"),
        (-(2**62), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "b"),
        (99, "b"),
        (99, "c"),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, ids string, shard string",
        [(*row, "x", "y") for row in rows[::-1]],
    )
    store = write_token_store(
        docs, str(tmp_path), tokenizer_path, end_id=7, layout=StorageLayout(encoding)
    )

    expected, offset = [], 0
    for doc_id, text in rows:
        token_ids = [*library.encode(text or "").ids, 7]
        expected.append(
            (
                offset,
                doc_id,
                len(token_ids),
                token_ids,
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    stored_docs = store.documents().select(
        "start", "doc_id", "n_tokens", "ids", ids_checksum(spark, "ids")
    )
    assert to_sorted_tuples(stored_docs) == expected
    largest_file = max(
        (tmp_path / "tokens").glob("*.parquet"), key=lambda file: file.stat().st_size
    )
    assert stored_as in pq.read_metadata(largest_file).row_group(0).column(4).encodings


def test_row_groups_are_bounded_ordered_and_indexed(sample_store):
    footers = [
        pq.read_metadata(file)
        for file in sorted(Path(sample_store, "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(footers) == 3 < len(row_groups)
    bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert bounds == sorted(bounds)
    for group in row_groups:
        assert (
            "DELTA_BINARY_PACKED" in group.column(0).encodings
            and group.column(0).has_column_index
        )
        assert group.column(4).has_offset_index
        assert (
            group.column(4).total_compressed_size
            < 1.5 * SMALL_PAGE_LAYOUT.row_group_bytes
        )


def test_point_lookup_skips_pages_and_metadata_query_prunes_ids_column(
    spark, sample_store
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        documents = TokenStore(spark, sample_store).documents()
        lookup_df = documents.filter("doc_id = 500")
        assert len(lookup_df.collect()) == 1
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value() <= 2 * SMALL_PAGE_LAYOUT.page_rows
    )
    assert "array<int>" not in get_physical_plan(documents.select("start"))


def test_token_range_matches_slice_of_concatenated_tokens(
    spark, library, sample_store, sample_tables
):
    docs = sorted(read_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"])
    all_tokens = [
        token for doc in docs for token in (*library.encode(doc["text"]).ids, 0)
    ]
    store = TokenStore(spark, sample_store)
    shard_boundary = to_sorted_tuples(store.manifest, "start")[1][0]
    for start, stop in [
        (0, 1),
        (5, 5),
        (shard_boundary - 3_000, shard_boundary + 10),
        (len(all_tokens) - 2, 10**12),
        (10**12, 10**13),
    ]:
        chunks = to_sorted_tuples(store.token_range(start, stop), "start", "ids")
        assert [token for _, token_ids in chunks for token in token_ids] == all_tokens[
            start:stop
        ]


def test_rejects_overwriting_existing_store_and_reading_incomplete_store(
    spark, tokenizer_path, sample_store, odd_docs
):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(odd_docs, sample_store, tokenizer_path)
    with pytest.raises(InputError, match="manifest"):
        TokenStore(spark, f"{sample_store}/tokens")
