"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve the input schema.

The first stage drops null and empty texts. The third drops rows with a null id and deduplicates by id.
Texts are never truncated, ties are broken by the smallest id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.llm.jaccard import drop_near_duplicates
from fleetlife.llm.quality import drop_low_quality
from fleetlife.llm.queries import (
    encode_documents,
    fit_toxicity_with_holdout,
    build_standard_mix,
)
from fleetlife.llm.tables import read_corpus_table
from fleetlife.llm.toxicity import drop_toxic
from fleetlife.storage import create_temp_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, fit_toxicity_with_holdout(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ids."""
    return build_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mix and compute digests of its token ids and decoded text."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in shared storage."""
    staging_dir = create_temp_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
