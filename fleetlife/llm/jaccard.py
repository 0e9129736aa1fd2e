"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two sets can reach similarity `t` only if their prefixes, the
first `n - ceil(t * n) + 1` of `n` shingles, overlap. Sets with the same size and prefix pass or fail that
filter together, so they are grouped; group pairs are filtered before being expanded into member pairs
and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

1. Prune documents with too many private shingles (found nowhere else) to match, and deduplicate the sets.
2. Collapse equal-sized sets that differ only in private shingles into a family. They overlap equally with
   every other set, so only one representative is verified. Group the families by size and prefix.
3. Partition the groups into blocks of bounded size. A tile is a pair of blocks with overlapping prefixes.
4. Filter each tile's group pairs in one task, verify their members, and emit a row per member, not per pair.
5. Merge the tiles' local components into global connected components.

No step introduces false negatives. Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components
from fleetlife.llm.joins import salted_join
from fleetlife.llm.runtime import limit_arrow_batch_size, checkpoint_and_cleanup
from fleetlife.llm.shingles import Similarity, shingle_set
from fleetlife.llm.tiles import (
    count_blocks,
    find_dense_cluster_links,
    find_prefix_links,
)
from fleetlife.operators.ordering import get_latest_records

_FindLinks = Callable[[DataFrame, Similarity], DataFrame]


def find_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    `component_id` is the smallest id in the document's connected component, and `n_links` is the number of
    other documents it matches. Texts are compared in full. Null texts and texts without words never match.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the text that sorts last.
    Columns other than `doc_id` and `text` are ignored, and empty input gives an empty result.
    """
    return _cluster_documents(docs, similarity, _find_all_links)


def find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the result of `find_similar_documents` without `n_links`.

    Counting links requires comparing every pair of families in a dense near-duplicate cluster. Clustering
    only needs enough links to connect them, so here the cost is linear in the cluster size.
    """
    return _cluster_documents(docs, similarity, _find_spanning_links).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from `find_duplicate_clusters`."""
    canonical_ids = checkpoint_and_cleanup(
        find_duplicate_clusters(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    tie_break = F.xxhash64(F.col("row").cast("string"))
    return (
        get_latest_records(rows, ["doc_id"], "row.text", tie_break)
        .join(canonical_ids, "doc_id")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, find_links: _FindLinks
) -> DataFrame:
    """Collapse documents into sets and families, link the families, and join the results back to the documents."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    shingled = checkpoint_and_cleanup(_shingle_documents(texts, similarity))
    candidates = shingled.filter(F.col("shingles").isNotNull()).withColumn(
        "fingerprint", _fingerprint("shingles")
    )
    sets = checkpoint_and_cleanup(
        candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("n_copies"),
            F.first("shingles").alias("shingles"),
        )
    )
    shared_shingles = checkpoint_and_cleanup(_extract_shared_shingles(sets, similarity))
    families = checkpoint_and_cleanup(_aggregate_families(shared_shingles))
    set_components = _resolve_set_components(
        shared_shingles, families, find_links(families, similarity), similarity
    )

    set_results = checkpoint_and_cleanup(
        sets.drop("shingles").join(set_components, "set_id", "left")
    )
    members = salted_join(
        candidates.drop("shingles"),
        set_results,
        "fingerprint",
        "doc_id",
        count="n_copies",
    )
    pruned_docs = shingled.filter(F.col("shingles").isNull()).selectExpr(
        "doc_id", "n_shingles", "doc_id as root", "0L"
    )
    return members.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(root, set_id) as component_id",
        "n_copies - 1 + nvl(n_links, 0) as n_links",
    ).union(pruned_docs)


def _shingle_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `shingles`, which is null if too few can be shared to reach the threshold."""
    with_private_counts = get_latest_records(texts, ["doc_id"], "text").join(
        checkpoint_and_cleanup(_count_private_shingles(texts, similarity)), "doc_id"
    )
    shingled = with_private_counts.withColumn(
        "shingles", shingle_set("text", similarity.width)
    )
    n_shingles = F.size("shingles").cast("long")
    is_candidate = (n_shingles > 0) & similarity.reached(
        n_shingles - F.col("n_private"), n_shingles
    )
    return shingled.select(
        "doc_id",
        n_shingles.alias("n_shingles"),
        F.when(is_candidate, F.col("shingles")).alias("shingles"),
    )


def _count_private_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute `n_private`, a lower bound on the number of shingles unique to each document.

    A document cannot match if its fraction of private shingles exceeds `1 - threshold`. Most documents are
    far above that, so it is enough to count, across all documents, the shingles in a hash range twice that
    wide. An underestimate is safe: the document just continues to the later steps.
    """
    sample_fraction = min(1.0, 2 * (1 - similarity.threshold))
    shingles = texts.select(
        "doc_id", F.explode(shingle_set("text", similarity.width)).alias("shingle")
    )
    sampled = shingles.filter(F.pmod("shingle", F.lit(1024)) < sample_fraction * 1024)
    doc_frequencies = sampled.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id")
    )
    private_shingles = doc_frequencies.filter("n_holders = 1").selectExpr(
        "doc_id", "true as is_shingle"
    )
    by_doc = private_shingles.union(texts.selectExpr("doc_id", "false")).groupBy(
        "doc_id"
    )
    # Fall back to 0 for duplicate ids, whose shingles cannot be attributed to a single row.
    return by_doc.agg(
        F.expr("if(count_if(not is_shingle) = 1, count_if(is_shingle), 0)").alias(
            "n_private"
        )
    )


def _extract_shared_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `set_id`, `n_copies`, `size`, `family_id` and family columns for sets whose prefix can overlap another.

    Private shingles sort first and never match, so `shingles` and `prefix` omit them.
    `anchor` is the first prefix shingle in the prefix's highest log2 frequency bucket, which near-duplicates
    tend to share. It only affects block assignment.
    """
    postings = sets.select(
        "set_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_frequencies = checkpoint_and_cleanup(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    by_set = salted_join(
        postings, shared_frequencies, "shingle", "set_id", count="n_sets"
    ).repartition("set_id")
    sorted_shingles = by_set.groupBy("set_id", "size").agg(
        F.expr("sort_array(collect_list((n_sets, shingle))) as shared")
    )

    numerator, denominator = similarity.ratio
    prefix_length = F.expr(
        f"int(size(shared) - (size * {numerator} + {denominator - 1}) div {denominator} + 1)"
    )
    with_prefixes = sorted_shingles.filter(prefix_length > 0).withColumn(
        "head", F.slice("shared", 1, prefix_length)
    )
    with_anchors = with_prefixes.selectExpr(
        "set_id",
        "size",
        "shared.shingle as shingles",
        "head.shingle as prefix",
        "array_min(transform(head, entry -> (-floor(log2(entry.n_sets)) as rarity, entry))).entry.shingle as anchor",
    )
    with_copy_counts = with_anchors.join(sets.select("set_id", "n_copies"), "set_id")
    return with_copy_counts.withColumn("family_id", _fingerprint("size", "shingles"))


def _aggregate_families(shared_shingles: DataFrame) -> DataFrame:
    """Return one row per family with its smallest `set_id`, `n_members` and total `n_copies`."""
    families = shared_shingles.groupBy("family_id").agg(
        F.min("set_id").alias("set_id"),
        F.count("*").alias("n_members"),
        F.sum("n_copies").alias("n_copies"),
        *(
            F.first(name).alias(name)
            for name in ("size", "shingles", "prefix", "anchor")
        ),
    )
    return families.withColumns(
        {"group_id": _fingerprint("size", "prefix"), "is_connected": F.lit(False)}
    )


def _find_all_links(families: DataFrame, similarity: Similarity) -> DataFrame:
    return checkpoint_and_cleanup(find_prefix_links(families, similarity))


def _find_spanning_links(families: DataFrame, similarity: Similarity) -> DataFrame:
    """Find enough links to produce the same connected components as the full set of links.

    Each multi-block component found by `find_dense_cluster_links` gets its own anchor. The join then
    compares it with all other families but skips its internal pairs, which are already connected.
    """
    dense_links = checkpoint_and_cleanup(find_dense_cluster_links(families, similarity))
    if dense_links.isEmpty():
        return _find_all_links(families, similarity)
    roots = connected_components(
        dense_links.select("set_id", "local_root")
    ).withColumnRenamed("node", "set_id")
    large_components = count_blocks(
        roots.join(families.select("set_id", "size"), "set_id"), "root"
    ).filter("n_blocks > 1")
    connected = salted_join(
        roots,
        checkpoint_and_cleanup(large_components),
        "root",
        "set_id",
        count="n_families",
    ).select("set_id", "root")
    regrouped = families.join(connected, "set_id", "left").withColumns(
        {
            "anchor": F.coalesce("root", "anchor"),
            "group_id": F.concat_ws(":", "group_id", "root"),
            "is_connected": F.col("root").isNotNull(),
        }
    )
    return dense_links.union(
        _find_all_links(checkpoint_and_cleanup(regrouped), similarity)
    )


def _resolve_set_components(
    shared_shingles: DataFrame,
    families: DataFrame,
    links: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return `set_id`, `root` and `n_links` for sets that match at least one other set.

    Members of a family match each other if their shared shingles reach the threshold. Otherwise, a link to
    any other family still puts them all in one component.
    """
    roots = connected_components(
        links.select("set_id", "local_root")
    ).withColumnRenamed("node", "set_id")
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    n_shared = F.size("shingles").cast("long")
    family_components = families.join(roots, "set_id", "left").join(
        degrees, "set_id", "left"
    )
    family_results = family_components.select(
        "family_id",
        "n_members",
        F.coalesce("root", "set_id").alias("root"),
        F.coalesce("n_links", F.lit(0)).alias("n_outside"),
        F.when(
            similarity.reached(n_shared, 2 * F.col("size") - n_shared),
            F.col("n_copies"),
        ).alias("n_inside"),
    )
    members = shared_shingles.select("set_id", "n_copies", "family_id")
    joined = salted_join(
        members,
        checkpoint_and_cleanup(family_results),
        "family_id",
        "set_id",
        count="n_members",
    )
    link_counts = joined.selectExpr(
        "set_id", "root", "n_outside + nvl(n_inside - n_copies, 0) as n_links"
    )
    return link_counts.filter("n_links > 0")


def _fingerprint(*columns: str) -> Column:
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (0, 1))
    )
