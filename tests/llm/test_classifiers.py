"""Tests for the toxicity and line quality classifiers, using synthetic insults and low-quality text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import queries
from flowsieve.llm.examples import Examples
from flowsieve.llm.learning import SampleLimit, collect_labelled_sample, sigmoid
from flowsieve.llm.line_quality import (
    Lines,
    chain_marginals,
    score_quality,
    train_quality,
)
from flowsieve.llm.stop_words import LANGUAGES
from flowsieve.llm.toxicity import Network, calibrate, score_toxicity, train_toxicity
from flowsieve.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, make_df

INSULTS = ["zorkface", "zorkfaced", "zorkfaces", "blarghead", "snivwit"]


def make_labelled_documents(spark, examples):
    texts, labels = zip(*examples, strict=True)
    return documents(spark, enumerate(texts)), make_df(
        spark, "doc_id BIGINT, label INT", enumerate(labels)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    def make_example(seed):
        insults = Random(seed).sample(INSULTS, 2) if seed % 5 == 0 else ["", ""]
        return " ".join(
            f"{generate_text((seed, i), 30)} {insult}"
            for i, insult in enumerate(insults)
        ), int(seed % 5 == 0)

    return train_toxicity(
        *make_labelled_documents(spark, map(make_example, range(300)))
    )


@pytest.fixture(scope="module")
def line_model(spark):
    def make_example(seed):
        text = "\n".join(
            generate_text((seed, line), 20).capitalize() + "."
            for line in range(1 + seed % 7)
        )
        return (text, 1) if seed % 4 else (text.upper().replace(" ", "!! "), 0)

    return train_quality(*make_labelled_documents(spark, map(make_example, range(200))))


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, sample_dir, query, label, least):
    scores_df = query(spark, sample_dir)
    assert "Exchange" not in get_query_plan(scores_df)
    held_out_pdf = (
        scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out_pdf.predicted == (held_out_pdf.score >= 0.5)).all()
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= least


def test_detects_insults_at_end_of_long_text_and_in_unseen_inflections(toxicity_model):
    long_text = generate_text("unseen", 50_000)
    texts = pa.array(
        [
            long_text,
            f"{long_text} SNIVWIT!",
            "the zorkfacery of it",
            generate_text(0, 50, "de"),
            "",
        ]
    )
    _, predicted, languages = toxicity_model.judge(texts)
    assert predicted.tolist() == [0, 1, 1, 0, 0]
    assert languages.to_pylist() == ["en", "en", "en", "de", "unknown"]


def test_detects_insults_next_to_unicode_symbols_and_unspaced_scripts(toxicity_model):
    texts = pa.array(
        [
            "the “snivwit”",
            "¡snivwit!",
            "the\u00a0snivwit🙂",
            "你是snivwit吗",
            "the “bade” 你好 🙂",
        ]
    )
    assert toxicity_model.judge(texts)[1].tolist() == [1, 1, 1, 1, 0]


def test_learns_toxic_phrases_whose_words_are_equally_common_in_non_toxic_text(spark):
    def make_example(seed):
        first, second = [("zork", "off"), ("get", "blarged")][seed % 2]
        filler = "" if seed % 5 == 0 else generate_text((seed, "between"), 50)
        return (
            f"{generate_text(seed, 50)} {first} {filler} {second} {generate_text((seed, 'after'), 50)}",
            int(not filler),
        )

    model = train_toxicity(
        *make_labelled_documents(spark, map(make_example, range(300)))
    )
    texts, labels = zip(*map(make_example, range(300, 400)), strict=True)
    assert tuple(model.judge(pa.array(texts))[1]) == labels


def test_learns_rare_insults_seen_in_only_three_documents(spark):
    insults = [
        "".join(Random(seed).choices("bcdfghjklmnpqrstvwxz", k=8))
        for seed in range(300)
    ]
    toxic_examples = [(f"{insult} {i}", 1) for i, insult in enumerate(insults * 3)]
    non_toxic_examples = [(f"bade {i}", 0) for i in range(1_000, 13_000)]
    model = train_toxicity(
        *make_labelled_documents(spark, toxic_examples + non_toxic_examples)
    )
    *insult_scores, unseen_word_score = model.judge(pa.array([*insults, "aeiou"]))[0]
    assert min(insult_scores) > 10 * unseen_word_score


def test_aggregates_cover_all_shards_and_weight_duplicates_as_one_example(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("flowsieve.llm.examples.SHARD_BYTES", 2_000)
    docs_df, labels_df = make_labelled_documents(
        spark,
        [*((f"{i} text", i % 2) for i in range(100)), *[("a copy", 1)] * 64, (None, 0)],
    )

    def key_by_length(texts):
        return [np.full(2, len(text), dtype=np.uint64) for text in texts.to_pylist()]

    def summarize_shard(batches):
        texts = [text for batch in batches for text in batch.texts.to_pylist()]
        return np.array(
            [
                1,
                len(texts),
                sum(
                    position * sum(text.encode()) for position, text in enumerate(texts)
                ),
            ]
        )

    examples = Examples.store(docs_df, labels_df)
    repartitioned_examples = Examples.store(docs_df.repartition(5), labels_df)
    assert (examples.weight, examples.positive) == (102, 51)
    assert_same_rows(
        examples.tally(key_by_length, least=3), [(6, 11.0, 6.0), (7, 90.0, 45.0)]
    )
    sums = examples.sum_over_shards(summarize_shard, 3)
    assert sums[:2].tolist() == [6, 165]
    assert np.array_equal(
        sums, repartitioned_examples.sum_over_shards(summarize_shard, 3)
    )


def test_calibration_raises_threshold_for_language_where_word_is_non_toxic(
    toxicity_model,
):
    texts = [
        f"{generate_text(seed, 30, language)} snivwit"
        for language in ("en", "de")
        for seed in range(30)
    ]
    thresholds = calibrate(
        toxicity_model.network, pa.array(texts), np.repeat([1, 0], 30)
    )
    threshold_by_language = dict(zip(LANGUAGES, thresholds, strict=True))
    assert (
        threshold_by_language["en"]
        <= threshold_by_language["fr"]
        == 0
        < threshold_by_language["de"]
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    embeddings = np.vstack([rng.normal(size=(6, 3)), np.zeros(3)])
    filters = [rng.normal(size=(width, 2, 3)) for width in (1, 3)]
    network = Network(
        np.arange(6), embeddings, filters, *rng.normal(size=(2, 4)), np.zeros(1)
    )
    embedding_indices = rng.integers(7, size=(2, 12))
    counts = np.array([5, 0, 7])
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(
            sigmoid(network.log_odds(embedding_indices, counts) * (2 * labels - 1))
        ).mean()

    for weights, gradient in zip(
        network.weights,
        network.gradients(embedding_indices, counts, labels),
        strict=True,
    ):
        delta = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-12
        )


def test_forward_backward_matches_brute_force_marginals():
    lengths = np.array([1, 0, 5, 3])
    transition_weight = 1.3
    emission_scores = np.random.default_rng(0).normal(size=lengths.sum())
    label_marginals, agreement_marginals = [], []
    for chain in np.split(emission_scores, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        same_as_next = np.array(
            [[a == b for a, b in pairwise(labels)] for labels in labellings]
        )
        weights = np.exp(
            labellings @ chain + transition_weight * same_as_next.sum(axis=1)
        )
        label_marginals.extend(weights @ labellings / weights.sum())
        agreement_marginals.extend(weights @ same_as_next / weights.sum())
    assert np.allclose(
        np.concatenate(chain_marginals(emission_scores, transition_weight, lengths)),
        label_marginals + agreement_marginals,
    )


def test_document_score_is_length_weighted_mean_of_line_scores(line_model):
    good_line = generate_text("good", 20).capitalize() + "."
    bad_line = generate_text("junk", 200).upper().replace(" ", "!! ")
    (score,), predicted, line_scores = line_model.judge(
        pa.array([f"{good_line}\n\n{good_line}x.\n{good_line}y.\n{bad_line}"])
    )
    (probabilities,) = line_scores.to_pylist()
    assert probabilities[0] > 0.5 > probabilities[-1] and predicted.tolist() == [0]
    line_lengths = [
        len(line.encode())
        for line in (good_line, good_line + "x.", good_line + "y.", bad_line)
    ]
    assert score == pytest.approx(np.average(probabilities, weights=line_lengths))


def test_line_features_are_independent_of_next_document_in_batch():
    first_line_features = (
        Lines.of(pa.array(["la la la la la", next_text])).in_context()[0]
        for next_text in ("la la la", "di")
    )
    assert np.array_equal(*first_line_features)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, generate_text(doc_id, 10)) for doc_id in range(10, 99)),
        ],
    )
    labels_df = make_df(
        spark,
        "doc_id BIGINT, label INT",
        [(None, 1), (3, None), *((i // 2, i % 2) for i in range(198))],
    )
    texts, sampled_labels = collect_labelled_sample(
        docs_df, labels_df, SampleLimit(documents=50, text_bytes=2_000)
    )
    assert (
        1_900 < sum(len(text.encode()) for text in texts.to_pylist()) <= 2_000
        and sampled_labels.all()
    )
    assert (
        texts
        == collect_labelled_sample(
            docs_df.repartition(5), labels_df, SampleLimit(50, 2_000)
        )[0]
    )


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, score_toxicity), (train_quality, score_quality)],
)
def test_training_and_scoring_handle_edge_cases_and_empty_input(spark, train, score):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "SCORE", "predicted"
    )
    labels_df = docs_df.select("doc_id", F.pmod("doc_id", F.lit(2)).alias("label"))
    for model in (train(docs_df, labels_df), train(docs_df.limit(0), labels_df)):
        rows = score(docs_df, model).collect()
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            0 <= row.score <= 1 and row["a.b"] == "clash" for row in rows
        )
        assert len({row.score for row in rows if not row.text}) == 1
    assert score(docs_df.limit(0), model).collect() == []
