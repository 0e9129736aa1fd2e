"""Tests that segment scans match brute force and that the toxicity model locates toxic passages in unseen text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm.queries import toxicity_scores
from fleetlife.llm.segments import find_best_segment, find_maximal_segments
from fleetlife.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, write_corpus
from tests.support import make_df, get_physical_plan, read_rows, to_sorted_tuples

# Made-up insults used as synthetic toxic terms.
INSULTS = ["grubwit", "gnashpot", "wozzock"]


def generate_text(rng: random.Random, n_words: int, n_insults: int = 0) -> str:
    words = generate_words(rng, n_words) + rng.choices(INSULTS, k=n_insults)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (
            i,
            generate_text(rng, rng.randrange(20, 200), 3 * (i % 6 == 0)),
            int(i % 6 == 0),
        )
        for i in range(400)
    ]
    rows += [*rows[:9], (None, "x", 1), (500, None, None)]
    labelled_docs = make_df(spark, "doc_id long, text string, toxic int", rows)
    return fit_toxicity(labelled_docs, labelled_docs)


def best_then_both_sides(scores: list[int], start: int, end: int) -> list[tuple]:
    candidates = [
        (sum(scores[i:j]), i - j, -i)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    total, neg_length, neg_start = max(candidates, default=(0, 0, 0))
    if total <= 0:
        return []
    i, j = -neg_start, -neg_start - neg_length
    return [
        *best_then_both_sides(scores, start, i),
        (i, j, total),
        *best_then_both_sides(scores, j, end),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_segment_scans_match_brute_force(scores):
    expected = best_then_both_sides(scores, 0, len(scores))
    assert find_maximal_segments(np.array(scores, float)) == expected
    assert find_best_segment(scores) == max(
        expected, key=lambda segment: segment[2], default=(0, 0, 0)
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(4)
    passages = [
        "GRUBWIT, you wozzock and gnashpot",
        "wozzock… grubwits gnashpot wozzock",
    ]
    text = f"🙂é {generate_text(rng, 9_000)} {passages[0]}! {generate_text(rng, 9_000)} {passages[1]}"
    assessment = (
        make_df(spark, "text string", [("first",), (text,)])
        .select(model.assess(spark, "text"))
        .collect()[1][0]
    )
    assert [
        text[passage.start : passage.end] for passage in assessment.passages
    ] == passages
    assert assessment.score >= TOXICITY_THRESHOLD


def test_drop_toxic_keeps_clean_and_edge_case_rows_unchanged(spark, model):
    rng = random.Random(5)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in range(5, 3_000, 97)),
    ]
    texts = clean_texts + [generate_text(rng, n, 3) for n in range(5, 200, 7)]
    docs = make_df(spark, "score long, text string", list(enumerate(texts)) * 2)
    filtered_docs = drop_toxic(docs, model)
    assert "Exchange" not in get_physical_plan(filtered_docs)
    assert to_sorted_tuples(filtered_docs) == sorted(
        list(enumerate(clean_texts)) * 2, key=lambda row: row[0]
    )


@pytest.mark.parametrize(
    "label, max_labelled, score",
    [(None, 9, 0.5), (0, 9, 0.25), (1, 9, 0.75), (0, 1, 1 / 3)],
)
def test_score_is_constant_when_training_data_lacks_a_class(
    spark, label, max_labelled, score
):
    docs = make_df(
        spark,
        "doc_id long, text string, toxic int",
        [(1, "a b", label), (2, None, label)],
    )
    fitted_model = fit_toxicity(docs, docs, max_labelled)
    assert (
        to_sorted_tuples(
            docs.select(fitted_model.assess(spark, "text")["score"].alias("score"))
        )
        == [(pytest.approx(score),)] * 2
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    scores = (
        toxicity_scores(spark, sample_tables)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_tables, "labels")}
    outcomes = [
        (toxic, scores.predicted[doc_id])
        for doc_id, toxic in labels.items()
        if scores.held_out[doc_id]
    ]
    assert (
        outcomes.count((1, 1)) >= outcomes.count((1, 0)) and outcomes.count((0, 1)) <= 1
    )

    flipped_labels = [
        (doc_id, toxic ^ int(scores.held_out[doc_id]))
        for doc_id, toxic in labels.items()
    ]
    docs = [
        (doc["doc_id"], doc["text"], None)
        for doc in read_rows(sample_tables, "documents")
    ]
    rerun_scores = toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels)
    )
    assert [
        score for _, score in to_sorted_tuples(rerun_scores, "doc_id", "score")
    ] == scores.score.tolist()
