"""Tests for the toxicity classifier chain, evaluated on held-out documents."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh3_64_intdigest

from shelfwatch.llm import queries, toxicity
from shelfwatch.llm.logistic import FEATURE_BITS
from shelfwatch.llm.toxicity import (
    SampleLimits,
    load_chain,
    save_chain,
    score_documents,
    train_chain,
)
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, read_rows

# Synthetic placeholders for insults and threats.
INSULTS = [f"Zorb{suffix}" for suffix in ("ix", "ux!", "ling", "o,", "ette", "ard")]
THREATS = ["grawl", "skree", "thunk"]
CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic boolean"


def labelled(doc_id: int) -> tuple[dict, tuple]:
    rng = random.Random(doc_id)
    has_insult = rng.random() < 0.15
    has_threat = rng.random() < 0.1
    tokens = [
        *generate_text(doc_id, rng.choice([8, 40, 300])).split(),
        *rng.choices(INSULTS, k=2 * has_insult),
    ]
    tokens += rng.choices(THREATS, k=2 * has_threat)
    rng.shuffle(tokens)
    return make_document(doc_id, " ".join(tokens)), (
        doc_id,
        int(has_insult),
        int(has_threat),
        has_insult or has_threat,
    )


@pytest.fixture(scope="module")
def training(spark):
    """Return training documents and labels, with edge cases in both and one toxic text duplicated in a third of the rows."""
    rows, labels = map(list, zip(*map(labelled, range(600)), strict=True))
    duplicates = [
        make_document(2_000 + n, f"{generate_text('copied', 80)} zorbix zorbo")
        for n in range(300)
    ]
    labels += [(row["doc_id"], 1, 0, True) for row in duplicates]
    labels += [
        labels[0],
        (None, 1, 1, True),
        (77_777, 1, 1, True),
        (9_100, 0, None, None),
        (9_001, None, None, False),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, *duplicates, *edge_case_documents()])
    )
    return docs_df, with_conflicting_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def chain(training):
    return train_chain(*training, CATEGORIES)


def test_held_out_recall_and_false_positive_rate_per_category(spark, chain):
    rows, labels = zip(*map(labelled, range(1_000, 1_500)), strict=True)
    scored_rows = sorted(
        collect_dicts(score_documents(create_documents_df(spark, rows), chain)),
        key=lambda row: row["doc_id"],
    )
    for i, category in enumerate(CATEGORIES, 1):
        y_true = np.array([bool(row[i]) for row in labels])
        y_pred = np.array([row[category] for row in scored_rows])
        assert y_pred[y_true].mean() >= 0.95
        assert y_pred[~y_true].mean() <= 0.01


def test_last_model_uses_upstream_probabilities(chain):
    assert [len(model.chain_weights) for model in chain.models] == [0, 1, 2]
    assert (chain.models[-1].chain_weights > 1).all()


def test_downstream_models_train_on_out_of_fold_predictions_within_sample_limits(
    training, monkeypatch
):
    fit_calls = []
    original_fit = toxicity.fit_logistic

    def fit_spy(features, upstream_probs, y_true, sample_weight):
        fit_calls.append(
            (
                features,
                upstream_probs,
                sample_weight,
                original_fit(features, upstream_probs, y_true, sample_weight),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    monkeypatch.setattr(toxicity, "WINDOW_WORDS", 1_000)
    docs_df, labels_df = training
    train_chain(
        docs_df,
        labels_df.filter("insult IS NOT NULL"),
        ["insult", "toxic"],
        3,
        SampleLimits(documents=200),
    )
    _, *fold_calls, (features, out_of_fold_probs, _, _) = fit_calls[:5]
    assert 150 < features.n_rows <= 200
    assert (sum(sample_weight == 0 for _, _, sample_weight, _ in fold_calls) == 1).all()
    for _, upstream_probs, sample_weight, model in fold_calls:
        assert out_of_fold_probs[sample_weight == 0, 0] == pytest.approx(
            model.predict(features, upstream_probs)[sample_weight == 0]
        )


def test_reloaded_chain_flags_toxic_end_of_long_text_but_not_edge_cases(
    spark, chain, tmp_path
):
    rows = [
        *edge_case_documents(),
        make_document(1, f"{'ka ' * 300_000} ZORBARD. zorbish zorbling"),
    ]
    save_chain(spark, chain, str(tmp_path / "chain.json"))
    reloaded_chain = load_chain(spark, str(tmp_path / "chain.json"))
    scored_df = score_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), reloaded_chain
    )
    assert_same_rows(
        scored_df.select("doc_id", "toxic"),
        [(row["doc_id"], row["doc_id"] == 1) for row in rows],
    )


def reference_probabilities(chain, text: str | None) -> list[float]:
    tokens = words((text or "").lower())
    n_windows = max(math.ceil(len(tokens) / toxicity.WINDOW_WORDS), 1)
    max_logits = [-math.inf] * len(chain.models)
    for window_index in range(n_windows):
        counts, upstream_probs = Counter(), []
        for word in (
            word
            for i, word in enumerate(tokens)
            if i * n_windows // len(tokens) == window_index
        ):
            stripped = word.strip(string.punctuation)
            forms = enumerate([stripped, stripped[:4], stripped[:5], word[-3:]])
            counts.update(
                (xxh3_64_intdigest(form.encode()) + form_index) % 2**FEATURE_BITS
                for form_index, form in forms
            )
        for model_index, model in enumerate(chain.models):
            feature_values = np.log1p([counts[feature] for feature in model.features])
            logit = (
                model.bias
                + model.chain_weights @ upstream_probs
                + model.weights @ feature_values
            )
            upstream_probs.append(1 / (1 + math.exp(-logit)))
            max_logits[model_index] = max(max_logits[model_index], logit)
    length_penalty = n_windows**toxicity.LENGTH_POWER
    return [
        1 / (1 + length_penalty * math.exp(cutoff - logit))
        for logit, cutoff in zip(max_logits, chain.cuts, strict=True)
    ]


def test_scores_match_python_reference_and_threshold_is_inclusive(spark, chain):
    rows = [
        *(labelled(n)[0] for n in range(1_000, 1_030)),
        make_document(1_030, None),
        make_document(1_031, generate_text(0, 1_001)),
    ]
    scored_rows = collect_dicts(
        score_documents(create_documents_df(spark, rows), chain).orderBy("doc_id")
    )
    for row, scores in zip(rows, scored_rows, strict=True):
        expected = reference_probabilities(chain, row["text"])
        assert [scores[f"{name}_probability"] for name in CATEGORIES] == pytest.approx(
            expected, rel=1e-4
        )
    at_threshold_df = score_documents(
        create_documents_df(spark, rows[30:31]),
        chain,
        threshold=scored_rows[30]["insult_probability"],
    )
    assert_same_rows(at_threshold_df.select("insult"), [(True,)])


def test_chain_trained_without_labels_flags_nothing(spark):
    untrained_chain = train_chain(
        create_documents_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        CATEGORIES,
    )
    assert (
        collect_dicts(score_documents(create_documents_df(spark, []), untrained_chain))
        == []
    )
    assert_same_rows(
        score_documents(
            create_documents_df(spark, [make_document(1, "zorbix")]), untrained_chain
        ).select("toxic"),
        [(False,)],
    )


def test_query_scores_every_document_and_agrees_with_labels(spark, sample_dir):
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in collect_dicts(queries.toxicity_scores(spark, sample_dir))
    }
    assert len(predictions) == len(read_rows(sample_dir, "documents"))
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["toxic"]
                for row in read_rows(sample_dir, "labels")
            ]
        )
        > 0.95
    )


def test_query_flags_held_out_toxic_texts_without_length_bias(
    spark, large_dir, tmp_path
):
    rows, labels, rng = (
        read_rows(large_dir, "documents"),
        read_rows(large_dir, "labels"),
        random.Random(7),
    )
    texts = {row["doc_id"]: row["text"] for row in rows}
    held_out_ids = {
        doc_id
        for doc_id, text in texts.items()
        if xxh3_64_intdigest(text.encode()) % 4 == 0
    }
    clean_ids, toxic_ids = (
        sorted(
            held_out_ids & {row["doc_id"] for row in labels if row["toxic"] == label}
        )
        for label in (0, 1)
    )
    long_texts = [
        " ".join(words(" ".join(map(texts.get, rng.sample(clean_ids, 150))))[:19_000])
        for _ in range(100)
    ]
    # Insert a synthetic insult into a long, otherwise clean text.
    long_texts.append(
        f"{long_texts[0][:60_000]} you worthless idiot, you pathetic clown {long_texts[0][60_000:]}"
    )
    rows += [make_document(-1 - n, text) for n, text in enumerate(long_texts)]
    training_labels = pa.Table.from_pylist(
        [row for row in labels if row["doc_id"] not in held_out_ids]
    )
    pq.write_table(training_labels, tmp_path / "labels.parquet")
    scored_df = queries.toxicity_scores(spark, write_documents(tmp_path, rows))
    flagged_ids = {row["doc_id"] for row in collect_dicts(scored_df) if row["toxic"]}
    assert len(flagged_ids.intersection(toxic_ids)) >= 0.9 * len(toxic_ids)
    assert len(flagged_ids.intersection(clean_ids)) <= 0.01 * len(clean_ids)
    assert len(flagged_ids.intersection(range(-100, 0))) <= 1 and -101 in flagged_ids
