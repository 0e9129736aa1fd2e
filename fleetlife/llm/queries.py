"""Predefined queries that run each corpus operator on a full table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.affinity import GroupAffinity
from fleetlife.llm.bpe import BytePairCodec
from fleetlife.llm.extraction import fit_content_model
from fleetlife.llm.jaccard import find_similar_documents
from fleetlife.llm.mixing import Mix, MixSettings, repeating_weights
from fleetlife.llm.neighbours import VectorIndex
from fleetlife.llm.pretokens import default_tokenizer_path
from fleetlife.llm.quality import BASE_RULES, assess
from fleetlife.llm.runtime import checkpoint_and_cleanup
from fleetlife.llm.sharding import assign_shards
from fleetlife.llm.shingles import Similarity
from fleetlife.llm.tables import read_corpus_table
from fleetlife.llm.token_counts import TokenCounter, find_frequent_pretokens
from fleetlife.llm.token_store import ids_checksum, write_token_store
from fleetlife.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from fleetlife.operators.ordering import get_latest_records
from fleetlife.storage import create_temp_dir

CONTEXT_TOKENS = 512
N_SHARDS = 40


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact and near duplicates into connected components (Jaccard similarity >= 0.9 on 3-word shingles)."""
    return find_similar_documents(
        read_corpus_table(spark, sf_dir, "documents"),
        Similarity(width=3, threshold=0.9),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(read_corpus_table(spark, sf_dir, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it passes all rules."""
    assessed = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", assess("text").alias("quality")
    )
    return assessed.select("doc_id", "quality.*").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(
            "failed_rules", F.lit([rule.name for rule in BASE_RULES])
        ).alias("base_failed"),
        (F.size("failed_rules") == 0).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the labels are held out to evaluate accuracy."""
    prediction = fit_toxicity_with_holdout(spark, sf_dir).assess(spark, "text")
    scored = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("verdict.passages").alias("n_passages"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's start offset, token count and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    stored = write_token_store(
        docs, create_temp_dir(spark, "tokens"), default_tokenizer_path()
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", ids_checksum(spark, "ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    texts = pages.select(
        "page_id",
        "url",
        fit_content_model(pages).main_text(spark, "html").alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context window."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    counter = TokenCounter(
        spark, default_tokenizer_path(), find_frequent_pretokens(docs)
    )
    n_bytes = F.expr("bigint(octet_length(nvl(text, ''))) as n_bytes")
    counts = docs.select("doc_id", n_bytes, counter.count("text").alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts.

    `size` is the text's byte length plus 16 bytes of record overhead; null text is treated as empty. Balancing
    by `rows` gives no guarantee about assignments after a shard is added, so `grown_shard` is null.
    """
    texts = read_corpus_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "binary(nvl(text, '')) as bytes"
    )
    digests = texts.selectExpr(
        "doc_id",
        "length(bytes) + 16L size",
        "crc32(bytes) crc",
        "unhex(sha2(bytes, 256)) sha",
    )
    digests = checkpoint_and_cleanup(get_latest_records(digests, ["doc_id"], "sha"))
    assignments = digests.join(
        assign_shards(digests, GroupAffinity(digests, "sha"), N_SHARDS), "doc_id"
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "crc as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count the standard mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_corpus_table(spark, sf_dir, "documents")).usage()


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, SHA-256 digests of the ids and decoded text, and `ids`."""
    round_trip = BytePairCodec(docs.sparkSession, default_tokenizer_path()).round_trip(
        "text"
    )
    return docs.select("doc_id", round_trip.alias("coded")).selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) as n_tokens",
        "sha2(array_join(cast(coded.ids as array<string>), ','), 256) as ids_sha256",
        "sha2(coded.decoded, 256) as decoded_sha256",
        "coded.ids",
    )


def fit_toxicity_with_holdout(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `sf_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with cyclic source weights 5, 2, 1, a word budget of 150% of the corpus, and at most two epochs."""
    return Mix(docs, repeating_weights(5, 2, 1), MixSettings(scale=1.5, max_epochs=2))


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
