import random
from dataclasses import replace

import numpy as np
from pyspark.sql.functions import avg, col, expr

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.jobs import read_defect_labels
from tallyhouse.llm.quality import (
    CoTrainingConfig,
    drop_low_quality_documents,
    score_quality,
)
from tallyhouse.llm.quality_model import ViewFeatures, ViewModel
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    prose,
    text_of,
    with_edge_case_rows,
)
from tests.support import make_df, rows, sample_dir

QUALITY_FLAG_SCHEMA = "doc_id bigint, spam boolean"


def test_holdout_predictions_match_labels(spark):
    folder = sample_dir("sf0.1")
    labels_df = read_defect_labels(spark, folder)
    is_holdout = col("doc_id") % 3 == 0
    scores = score_quality(
        read_table(spark, folder, "documents"), labels_df.filter(~is_holdout)
    )
    label_class = expr(
        "CASE WHEN junk THEN 'junk' WHEN toxic THEN 'toxic' ELSE 'clean' END"
    )
    holdout_df = scores.join(labels_df.filter(is_holdout), "doc_id")
    keep_rates = dict(
        rows(holdout_df.groupBy(label_class).agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates["clean"] > 0.99
    assert keep_rates["junk"] < 0.02
    assert keep_rates["toxic"] < 0.06


def test_model_does_not_overfit_spuriously_correlated_tokens(monkeypatch):
    """Fit on long synthetic documents with random tokens and random labels."""
    # Lower the evidence threshold so that many spurious tokens enter the lexicon.
    monkeypatch.setattr("tallyhouse.llm.quality_model.MIN_TOKEN_EVIDENCE", 10.8)
    rng = np.random.default_rng(0)
    tokens = np.concatenate(
        [rng.choice(50_000, 500, replace=False) for _ in range(1500)]
    )
    features = ViewFeatures(
        np.zeros((1500, 1)), np.repeat(np.arange(1500), 500), tokens
    )
    labels = np.append(rng.random(1000) < 0.1, [np.nan] * 500)
    model = ViewModel.fit(features, labels)
    assert len(model.tokens) > 20
    assert (model.log_odds(features)[1000:] < 0).all()


def test_co_training_learns_spam_token_from_unlabelled_rows(spark):
    """Synthetic spam from one source uses two words, only one of which appears in labelled rows."""
    rng, values = random.Random(1), []
    for source, word, count in [
        ("farm", "casino", 30),
        ("press", "garden", 60),
        ("farm", "jackpot", 100),
        ("press", "garden", 200),
        ("blog", "jackpot", 10),
        ("blog", "garden", 10),
    ]:
        for _ in range(count):
            text = text_of(prose(rng.getrandbits(30), 40), [word])
            values.append((len(values), text, "en", source, 200))
    docs = make_df(spark, DOCUMENT_SCHEMA, values)
    labels_df = make_df(spark, QUALITY_FLAG_SCHEMA, [(i, i < 30) for i in range(90)])

    def compute_spam_margin(exchanges):
        scores = score_quality(
            docs, labels_df, replace(CoTrainingConfig(), exchanges=exchanges)
        )
        blog_scores = [score for _, score in rows(scores, "doc_id", "spam_score")[-20:]]
        return min(blog_scores[:10]) - max(blog_scores[10:])

    assert compute_spam_margin(exchanges=0) < 0.05
    assert compute_spam_margin(exchanges=1) > 0.2


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    texts = [text_of(prose(i, 30), ["casino"] * (i < 20)) for i in range(60)]
    docs = with_edge_case_rows(
        make_documents(spark, [*texts, text_of(prose(99, 100_000), ["casino"])])
    )
    labels = [(i, i < 20) for i in range(60)] + [
        (0, False),
        (21, None),
        (None, True),
        (777, True),
    ]
    labels_df = make_df(spark, QUALITY_FLAG_SCHEMA, labels)
    config = CoTrainingConfig(max_labelled=50, exchanges=1)
    scores = {row[0]: row[1:] for row in rows(score_quality(docs, labels_df, config))}
    assert len(scores) == 69
    assert all(
        0 <= spam <= 1 and 0 <= quality <= 1 for spam, quality, _ in scores.values()
    )
    assert [scores[i][2] for i in range(60)] == [i >= 20 for i in range(60)]
    assert [scores[i][1:] for i in (-1, -2, -3)] == [(0.0, False)] * 3


def test_drops_only_blank_texts_when_labels_are_insufficient(spark):
    docs = make_documents(spark, ["some words", "more words", None])
    filtered_df = drop_low_quality_documents(
        docs, make_df(spark, QUALITY_FLAG_SCHEMA, [(0, False)])
    )
    assert rows(filtered_df) == rows(docs)[:2]
    assert score_quality(
        make_documents(spark, []), make_df(spark, QUALITY_FLAG_SCHEMA, [])
    ).isEmpty()
