"""Mix sources to target weights using only DataFrame operations.

Each source is a stream of documents in seeded random order, repeated until it reaches its target and split
into blocks of equal word count. A splitting tree allocates each source's exact quota of blocks across the
shards. Shards take disjoint ranges of the source's permuted blocks and shuffle their documents locally.
Planning uses only ids and sizes; texts are not shuffled until `Mix.documents` is used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.errors import UsageError
from fleetlife.llm.joins import broadcast_if_small
from fleetlife.llm.runtime import checkpoint_and_cleanup
from fleetlife.llm.splitting import split_quotas
from fleetlife.llm.text import split_words
from fleetlife.operators.ordering import get_latest_records, running_totals

# A prime larger than any block count, so multiplying by it modulo that count permutes a source's blocks.
_PRIME = 2**61 - 1


def repeating_weights(*weights: float) -> Column:
    """Assign weights cyclically to sources sorted by name in code point order, nulls last."""
    return F.array(*map(F.lit, map(float, weights)))[F.col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = (
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `scale` times the input word count, using each document at most `max_epochs` times.

    The mix has at least `min_shards` shards, and more if they would exceed `shard_words` words.
    """

    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_words: int = 1 << 24
    min_shards: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise UsageError(
                "scale must not be negative, and epochs, sizes and shards must be at least 1"
            )


class Mix:
    """A weighted mix of documents with `doc_id`, `source` and `text` columns. Sizes are word counts.

    `weight` is an expression over `source`, `source_no` and `source_size`. The word budget is allocated by
    weight; each source is capped at `max_epochs`, and any excess is redistributed among the others.

    Documents are never split, so a source misses its target by at most half a document, and usually by a few
    words. Null is treated as a regular source. Null texts, texts without words, and sources with a null or
    non-positive weight are never sampled. Rows with a null id are dropped, and duplicate ids are resolved
    by hash. Ties are broken by smallest id, so results are deterministic on any cluster. Other columns do
    not affect sampling, and empty input gives an empty mix.

    - `sources`: `source`, `source_no`, `source_size` and `target`.
    - `draws`: `doc_id`, zero-based `epoch`, `size`, `shard`, and `lot`, the random sort key within the shard.
    """

    def __init__(
        self, docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
    ) -> None:
        self._docs = docs.filter(F.col("doc_id").isNotNull())
        self._settings = settings
        word_counts = self._docs.select(
            "doc_id",
            "source",
            F.size(split_words("text")).cast("long").alias("size"),
            _variant_hash(),
        )
        doc_sizes = checkpoint_and_cleanup(
            get_latest_records(word_counts, ["doc_id"], "variant").drop("variant")
        )
        self.sources = checkpoint_and_cleanup(
            _compute_target_sizes(doc_sizes, weight, settings)
        )
        n_sources, n_words = self.sources.agg(
            F.count("*"), F.sum(F.round("target").cast("long"))
        ).first()
        self.n_shards = max(
            settings.min_shards, math.ceil((n_words or 0) / settings.shard_words)
        )
        self._per_source = partial(broadcast_if_small, n_rows=n_sources)
        self._streams = checkpoint_and_cleanup(self._lined_up(doc_sizes))
        self.draws = self._dealt(self._chosen())

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source`."""
        sampled_words = self.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        rows = self._streams.join(self._per_source(self.sources), "source_no").join(
            sampled_words, "doc_id", "left"
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) as taken",
            "source",
        )

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return the full input row for each draw, with each shard in a single partition in shuffled order.

        If `shard_column` is given, the shard number is written to it, replacing any existing column of that name.
        """
        rows = get_latest_records(
            self._docs.select("doc_id", _variant_hash(), F.struct("*").alias("row")),
            ["doc_id"],
            "variant",
        )
        sampled = rows.join(self.draws, "doc_id").select("shard", "lot", "row")
        shuffled = sampled.repartition("shard").sortWithinPartitions("shard", "lot")
        if shard_column:
            shuffled = shuffled.withColumn(
                "row", F.col("row").withField(shard_column, F.col("shard"))
            )
        return shuffled.select("row.*")

    def _goals(self) -> DataFrame:
        """Split each source's rounded word target into `n_epochs` full epochs and a remainder, `rest`."""
        targets = self.sources.filter("source_size > 0").withColumn(
            "goal", F.round("target").cast("long")
        )
        return targets.selectExpr(
            "source_no",
            "source_size",
            "int(goal div source_size) as n_epochs",
            "goal % source_size as rest",
            f"(goal + {self._settings.block_words - 1}) div {self._settings.block_words} as n_blocks",
        )

    def _lined_up(self, doc_sizes: DataFrame) -> DataFrame:
        """Return `doc_id`, `source_no`, `size` and `offset`, the word offset in the source's seeded random order."""
        source_lookup = self._per_source(
            self.sources.selectExpr("source as name", "source_no")
        )
        with_source_no = doc_sizes.join(
            source_lookup, F.col("source").eqNullSafe(F.col("name"))
        )
        # The hash is collision-free on integer ids, so the sort key has no ties.
        with_sort_key = with_source_no.selectExpr(
            "doc_id",
            "source_no",
            "size",
            f"xxhash64({self._settings.seed}, doc_id) as lot",
        )
        totals = running_totals(with_sort_key, ["source_no"], "lot", ["size"])
        return totals.selectExpr(
            "doc_id", "source_no", "size", "running_size - size as offset"
        )

    def _cleared_streams(self) -> DataFrame:
        """Join the streams with their targets and reposition the document that straddles each cutoff.

        That document is likely to be long. It moves to the front if it fits in the remainder, otherwise to the end.
        """
        streams = self._streams.filter("size > 0").join(
            self._per_source(self._goals()), "source_no"
        )
        boundary_docs = streams.filter("offset <= rest and rest < offset + size")
        boundary_spans = boundary_docs.selectExpr(
            "source_no", "offset as cut_offset", "size as cut_size"
        )
        adjusted_offset_sql = """case
            when offset = cut_offset then if(size <= rest, 0, source_size - size)
            when offset < cut_offset and cut_size <= rest then offset + cut_size
            when offset > cut_offset and cut_size > rest then offset - cut_size
            else offset end"""
        return streams.join(self._per_source(boundary_spans), "source_no").withColumn(
            "offset", F.expr(adjusted_offset_sql)
        )

    def _chosen(self) -> DataFrame:
        """Select the draws that fit each source's target, plus at most one that best fills the remaining gap."""
        streams = self._cleared_streams()
        with_draw_counts = streams.withColumn(
            "n_uses", F.expr("n_epochs + int(offset + size <= rest)")
        )
        base_draws = with_draw_counts.filter("n_uses > 0").withColumn(
            "epoch", F.expr("explode(sequence(0, n_uses - 1))")
        )

        overflow_docs = streams.filter("offset + size > rest")
        gaps = overflow_docs.groupBy("source_no").agg(
            F.expr("max(rest - offset) as gap")
        )
        candidates = overflow_docs.join(self._per_source(gaps), "source_no").filter(
            "size < 2 * gap"
        )
        best_fit = F.expr(
            "min((abs(size - gap) as miss, doc_id, size, n_epochs as epoch, rest - gap as offset)) as use"
        )
        extra_draws = (
            candidates.groupBy("source_no")
            .agg(best_fit)
            .select("source_no", "use.*")
            .drop("miss")
        )
        return extra_draws.unionByName(base_draws.select(extra_draws.columns))

    def _dealt(self, draws: DataFrame) -> DataFrame:
        """Assign each draw to the shard that owns its starting block."""
        seed, targets = self._settings.seed, self._goals()
        shard_ranges = split_quotas(targets, self.n_shards, seed)
        block_assignments = shard_ranges.selectExpr(
            "source_no",
            "shard",
            "explode(sequence(first, first + n_blocks - 1)) as place",
        )
        block_index_sql = f"cast((epoch * source_size + offset) div {self._settings.block_words} as decimal(18, 0))"
        permuted_index = F.expr(
            f"bigint(pmod({block_index_sql} * {_PRIME} + xxhash64({seed}, source_no), n_blocks))"
        )
        permuted = draws.join(self._per_source(targets), "source_no").withColumn(
            "place", permuted_index
        )
        # Force a sort-merge join: Spark estimates this side's size from the tree's single root and would broadcast it.
        sharded = permuted.join(block_assignments.hint("merge"), ["source_no", "place"])
        return sharded.selectExpr(
            "doc_id",
            "epoch",
            "size",
            "shard",
            f"xxhash64({seed}, epoch, doc_id) as lot",
        )


def _variant_hash() -> Column:
    return F.xxhash64("source", F.lit(0), "text").alias("variant")


def _compute_target_sizes(
    doc_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute targets by water-filling: each source gets its weight times a common level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Treating any prefix of that order as capped
    gives a candidate level that uses the full budget, and the true level is the highest candidate. The
    unpartitioned windows hold only one row per source.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    sources = sources.withColumn(
        "cap", F.expr(f"if(weight > 0, source_size * {settings.max_epochs}, 0)")
    )

    ascending_window = Window.orderBy(F.try_divide("cap", "weight"), "source_no")
    descending_window = Window.orderBy(
        F.try_divide("cap", "weight").desc(), F.desc("source_no")
    )
    budget = settings.scale * F.sum("source_size").over(Window.partitionBy())
    remaining_budget = budget - (F.sum("cap").over(ascending_window) - F.col("cap"))
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(descending_window))
    )
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight") * F.max("level").over(Window.partitionBy()),
    )
    return levels.select("source", "source_no", "source_size", target.alias("target"))
