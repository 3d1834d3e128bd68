"""Tests for the toxicity classifier. The toxic terms are made-up nonsense words."""

import random

import numpy as np
import pytest

from capshare.llm import toxicity
from capshare.llm.documents import with_doc_id
from capshare.llm.toxicity import fit_toxicity
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)

TOXIC_WORDS = ("grunxch", "ßnörkel", "blarght")


def make_document_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(20, 400)).split()
    if doc_id % 4 == 0:
        for i in rng.sample(range(len(words)), 2 + len(words) // 50):
            words[i] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [(i, make_document_text(i)) for i in range(300)] + [(300, None), (None, "x")],
    )
    labels = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (300, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        make_labels_df(spark, labels),
        max_examples=250,
    )


def test_classifies_held_out_texts(spark, model):
    held_out_df = make_documents_df(
        spark, [(i, make_document_text(i)) for i in range(400, 600)]
    )
    scores_df = with_doc_id(model.score(held_out_df))
    assert scores_df.filter("predicted != int(doc_id % 4 = 0)").count() <= 2


def test_scores_edge_case_rows_on_full_text(spark, model):
    text_with_toxic_suffix = f"{generate_text(1, 30_000)} {' '.join(TOXIC_WORDS * 300)}"
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 30_000)),
        (4, text_with_toxic_suffix),
        (None, make_document_text(8).upper()),
    ]
    scores_df = with_doc_id(
        model.score(
            with_conflicting_columns(make_documents_df(spark, rows + rows[-1:]))
        )
    )
    expected = [(1, 0), (2, 0), (3, 0), (4, 1), (None, 1), (None, 1)]
    assert_rows(
        scores_df.filter("score BETWEEN 0 AND 1").select("doc_id", "predicted"),
        expected,
    )
    assert_rows(model.score(make_documents_df(spark, [])), [])


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, given, score):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity(docs_df, make_labels_df(spark, given))
    assert_rows(model.score(docs_df).select("score"), [(score,)] * 2)


def test_chunking_does_not_drop_or_double_count_ngrams(monkeypatch):
    text = generate_text(1, 100)
    bucket_mask = np.ones(toxicity.N_BUCKETS, bool)
    expected = toxicity._compute_bucket_frequencies(text, bucket_mask)
    monkeypatch.setattr(toxicity, "CHARS_AT_ONCE", 7)
    np.testing.assert_array_equal(
        toxicity._compute_bucket_frequencies(text, bucket_mask), expected
    )
