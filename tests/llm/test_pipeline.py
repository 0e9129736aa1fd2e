"""Tests that each corpus pipeline stage removes exactly the documents it is meant to filter out."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import generate_words, write_corpus
from tests.support import to_sorted_tuples


def test_stages_drop_bad_documents_and_keep_clean_ones(spark, library, tmp_path):
    rng = random.Random(13)

    def generate_text() -> str:
        return " ".join(generate_words(rng, rng.randrange(80, 200)))

    # The low-quality and toxic texts are synthetic.
    clean = {i: generate_text() for i in range(200)} | {
        200: " ".join(generate_words(rng, 30_000))
    }
    low_quality = dict(
        enumerate(
            [
                None,
                "",
                "too short",
                "buy now " * 40,
                generate_text().replace(" ", " ### "),
            ],
            1_000,
        )
    )
    toxic = {
        i: f"{generate_text()} grubwit wozzock, you grubwit {generate_text()}"
        for i in range(2_000, 2_050)
    }
    duplicates = {
        3_000: clean[0],
        3_001: clean[1].upper(),
        3_002: clean[2] + " indeed",
        3_003: "so " + clean[200],
    }
    docs = [
        (i, text, ["a", "a", "b", None][i % 4])
        for i, text in (clean | low_quality | toxic | duplicates).items()
    ]
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic] if i % 5]
    docs += [docs[5], (None, generate_text(), "a")]
    corpus_dir = write_corpus(
        tmp_path, ("row", "size", "ids"), documents=docs, labels=labels
    )

    df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.schema == input_df.schema
        stage(spark, df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        df = spark.read.parquet(f"{corpus_dir}/{name}")
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_sorted_tuples(df, "doc_id")
        )

    assert id_counts_by_stage["quality_rules"] == Counter(
        [*clean, *toxic, *duplicates, 5, None]
    )
    assert id_counts_by_stage["toxicity"] == Counter([*clean, *duplicates, 5, None])
    assert id_counts_by_stage["near_duplicates"] == Counter(list(clean))
    mix_counts = id_counts_by_stage["source_mix"]
    n_words = {i: len(text.split()) for i, text in clean.items()}
    assert (
        max(mix_counts.values()) == 2
        and id_counts_by_stage["bpe_encoding"] == mix_counts
    )
    # The long document is too large to upsample, so its source gets closest to its target by repeating all the others.
    assert all(mix_counts[i] == (1 if i == 200 else 2) for i in clean if i % 4 < 2)
    assert (
        abs(
            sum(n_words[i] * n for i, n in mix_counts.items())
            - 1.5 * sum(n_words.values())
        )
        < n_words[200] / 2
    )
    assert all(
        token_ids == library.encode(clean[i]).ids
        for i, token_ids in to_sorted_tuples(df, "doc_id", "ids")
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result_df.isEmpty()
    )
