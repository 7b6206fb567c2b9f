"""Tests for the toxicity classifier on held-out texts. All sentences, insults and labels are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quotemill.llm.queries import document_toxicity
from quotemill.llm.toxicity import (
    IDENTITY_TERMS,
    fit_toxicity,
    score_toxicity,
    swap_identities,
)
from quotemill.session import create_small_dataframe
from tests.llm.texts import as_dicts, documents, make_prose, read_sample_rows

INSULTS = ("blorps", "blorpish", "snarfed", "snarfing")


def make_biased_examples() -> list[tuple[str, int]]:
    """Build examples where identity terms appear only in toxic texts and are sometimes the only signal."""
    rng = random.Random(1)
    identity_terms = ("gay", "muslim", "women")
    toxic_texts = [
        f"{make_prose(12, i)} {rng.choice(identity_terms)} {rng.choice(INSULTS) * (i % 5 > 0)}"
        for i in range(100)
    ]
    return [(text, 1) for text in toxic_texts] + [
        (make_prose(14 if i % 20 else 20_000, i), 0) for i in range(100, 500)
    ]


def fit(spark, examples, **options):
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    labels_df = create_small_dataframe(
        spark, enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    return fit_toxicity(docs_df, labels_df, **options)


def score_texts(spark, model, texts) -> np.ndarray:
    return np.array(
        [
            row.toxicity
            for row in score_toxicity(
                documents(spark, enumerate(texts)), model
            ).collect()
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, make_biased_examples())


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    spark, model
):
    mentions = [
        f"{make_prose(12, 900)} {term}"
        for term in ("gay", "muslim", "women", "straight", "christian", "men")
    ]
    baseline_scores = score_texts(
        spark, fit(spark, make_biased_examples(), pairing=0), mentions
    )
    paired_scores = score_texts(spark, model, mentions)
    assert (baseline_scores[:3] > 0.5).all() and (baseline_scores[3:] < 0.5).all()
    assert paired_scores.max() < 0.2 and np.ptp(paired_scores) < 0.05
    assert (
        score_texts(
            spark,
            model,
            [f"{make_prose(12, 901)} {insult}" for insult in (*INSULTS, "SNARFER!")],
        )
        > 0.5
    ).all()


def test_swaps_only_whole_word_identity_terms_within_their_group():
    text = "A manual. Gay men, and a gay man!\nNothing"
    original, neutral = swap_identities(text, IDENTITY_TERMS, True)
    assert (original, neutral) == (
        " gay men, and a gay man",
        " local people, and a local person",
    )
    first_replacement, _, _, _, second_replacement, _ = swap_identities(
        text, IDENTITY_TERMS, False
    )[1].split()
    assert (
        first_replacement == second_replacement != "gay"
        and first_replacement in IDENTITY_TERMS[0]
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = make_prose(300_000, 7)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, clean_text + " blorps snarfed" * 10]
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_empty_texts_duplicates_and_column_name_collisions(spark, model):
    docs_df = documents(
        spark, [(None, None), (1, ""), (2, "blorps"), (2, "blorps")]
    ).withColumn("toxicity", lit("old"))
    scored_df = score_toxicity(docs_df, model)
    scores = [row.toxicity for row in scored_df.collect()]
    assert (
        scored_df.columns == docs_df.columns
        and 0 < scores[0] == scores[1] < 0.5 < scores[2] == scores[3] <= 1
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_model_ignores_duplicates_and_invalid_or_conflicting_labels(spark, model):
    examples = make_biased_examples()
    noisy_examples = [examples[0]] * 50 + [
        (examples[1][0], 0),
        ("blorps", None),
        ("snarfed", 7),
    ]
    refit_model = fit(spark, examples + noisy_examples)
    assert refit_model.terms == model.terms and refit_model.weights == pytest.approx(
        model.weights
    )


@pytest.mark.parametrize(
    "examples", [[], [("fine", 0), (None, 0)]], ids=["no labels", "no toxic labels"]
)
def test_flags_nothing_when_trained_without_toxic_examples(spark, examples):
    assert (score_texts(spark, fit(spark, examples), ["blorps", "", None]) < 0.5).all()


def test_limits_training_sample_and_vocabulary_size(spark):
    small_model = fit(spark, make_biased_examples(), max_per_class=30, max_terms=3)
    assert len(small_model.terms) <= 3 and small_model.bias > -1.2


def test_classifies_held_out_sample_documents(spark, sample_dir):
    # Only the largest sample dataset has enough held-out toxic documents to measure recall.
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["toxic"] is not None
    }
    result = as_dicts(document_toxicity(spark, sample_dir))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in result)
    held_out = [row for row in result if row["held_out"] and row["doc_id"] in labels]
    outcomes = [(labels[row["doc_id"]], row["predicted"]) for row in held_out]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.01
