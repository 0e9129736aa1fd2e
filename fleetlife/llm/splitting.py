"""Split exact quotas across shards by recursive multivariate hypergeometric sampling, using Spark SQL functions.

If all blocks were shuffled and then split into shards, the per-source block counts in each half of the shards
would follow a multivariate hypergeometric distribution, and likewise within each half. Sampling those counts
directly produces the same distribution without a global sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import let
from fleetlife.session import get_target_parallelism

_LEVELS_PER_TASK = 6


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in `draws` draws without replacement from `total` items containing `successes`.

    Uses the Gumbel-max trick and is deterministic for a given seed. Probabilities of consecutive outcomes have a
    simple ratio, so no factorials are needed. Outcomes more than `max_deviation` from the mean are skipped, as
    their combined probability is below 1e-21.
    """
    mean = draws * F.try_divide(successes, total)
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, key: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"), key.alias("key"), outcome.alias("outcome")
        )

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2**52
        next_log_weight = acc["log_weight"] + F.log(
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        key = acc["log_weight"] - F.log(-F.log(uniform))
        return make_state(
            next_log_weight,
            F.greatest(key, acc["key"]),
            F.when(key > acc["key"], k).otherwise(acc["outcome"]),
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["outcome"]


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split (`source_no`, `n_blocks`) quotas into per-`shard` ranges of `n_blocks` starting at offset `first`.

    A source's ranges are disjoint and cover its quota exactly, and shard totals differ by at most one.
    Each tree node is a single row holding an array of its sources, which scales to a few thousand sources.
    """
    ranges = quotas.filter("n_blocks > 0").selectExpr(
        "(source_no, 0L as first, bigint(n_blocks) as n_blocks) as run"
    )
    nodes = ranges.selectExpr(
        "0 as shard", f"{n_shards} as width", "sort_array(collect_list(run)) as runs"
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).filter("size(runs) > 0")
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(
                get_target_parallelism(quotas.sparkSession), "shard"
            )
    return nodes.select("shard", F.inline("runs"))


def _split_node(seed: int) -> Column:
    """Return the two children of a node that covers `width` shards starting at `shard`."""
    left_width = F.expr("int(width div 2)")
    n_blocks = "aggregate(runs, 0L, (total, run) -> total + run.n_blocks)"

    def make_state(total: Column, draws: Column, left_counts: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("drawn"), left_counts.alias("taken")
        )

    def sample_source(acc: Column, block_range: Column) -> Column:
        source_seed = F.xxhash64(
            F.lit(seed), "shard", "width", block_range["source_no"]
        )
        return let(
            sample_hypergeometric(
                acc["total"], block_range["n_blocks"], acc["drawn"], source_seed
            ),
            lambda n: make_state(
                acc["total"] - block_range["n_blocks"],
                acc["drawn"] - n,
                F.concat(acc["taken"], F.array(n)),
            ),
        )

    def make_child(shard: Column, width: Column, ranges: Column) -> Column:
        non_empty = F.filter(ranges, lambda block_range: block_range["n_blocks"] > 0)
        return F.struct(
            shard.alias("shard"), width.alias("width"), non_empty.alias("runs")
        )

    def slice_range(block_range: Column, offset: Column | int, n: Column) -> Column:
        return block_range.withField("first", block_range["first"] + offset).withField(
            "n_blocks", n
        )

    def make_children(left_counts: Column) -> Column:
        left = F.zip_with(
            "runs", left_counts, lambda block_range, n: slice_range(block_range, 0, n)
        )
        right = F.zip_with(
            "runs",
            left_counts,
            lambda block_range, n: slice_range(
                block_range, n, block_range["n_blocks"] - n
            ),
        )
        shard, width = F.col("shard"), F.col("width")
        return F.array(
            make_child(shard, left_width, left),
            make_child(shard + left_width, width - left_width, right),
        )

    initial_state = make_state(
        F.expr(n_blocks),
        F.expr(f"{n_blocks} * (width div 2) div width"),
        F.array().cast("array<long>"),
    )
    return let(
        F.aggregate("runs", initial_state, sample_source)["taken"], make_children
    )
