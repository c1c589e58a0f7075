"""Test language model scoring against a pure Python reference that uses exact n-gram counts."""

import math
import random
from collections import Counter
from pickle import PickleBuffer
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.batches import mmap_broadcast
from shelfwatch.llm.bloom import (
    LEVEL_COUNTS,
    LogFrequencyFilter,
    build_filter_words,
    quantise,
)
from shelfwatch.llm.compression import pack, pack_keys, unpack, unpack_keys
from shelfwatch.llm.language_model import (
    SmoothingConfig,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    lowercase_words,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, read_rows

START, END = object(), object()


def extract_ngrams(text: str | None) -> list[tuple]:
    """Return the n-gram of up to three tokens ending at each position in the text."""
    tokens = [START, *lowercase_words(text), END]
    return [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(len(tokens))]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], min_count: int = 1):
        self.min_count = min_count
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text)
            for start in range(len(ngram))
        )
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.n_tokens = sum(unigram_counts)
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    def base(self, text: str | None) -> tuple[int, int, float]:
        counts = [self.counts[ngram[-1:]] for ngram in extract_ngrams(text)[1:]]
        return (
            len(counts),
            sum(n > 0 for n in counts),
            math.fsum(math.log10((n + 1) / self.outcomes) for n in counts),
        )

    def stored(self, ngram: tuple) -> float:
        count = self.counts[ngram]
        return (
            LEVEL_COUNTS[quantise(count)]
            if len(ngram) == 1 or count >= self.min_count
            else 0
        )

    def score(self, text: str | None) -> float:
        total = 0.0
        for ngram in extract_ngrams(text)[1:]:
            probability = (self.stored(ngram[-1:]) + 1) / self.outcomes
            for order in range(2, len(ngram) + 1):
                if context_count := self.stored(ngram[-order:-1]):
                    probability += SmoothingConfig().weight * (
                        self.stored(ngram[-order:]) / context_count - probability
                    )
            total += math.log10(probability)
        return total


def generate_phrase_text(seed: int) -> str:
    """Generate text from a fixed set of phrases so that word order affects its score."""
    return " ".join(
        generate_text(("phrase", phrase_id), 5)
        for phrase_id in random.Random(seed).choices(range(150), k=40)
    )


@pytest.fixture(scope="module")
def training() -> list[dict]:
    return [
        *(make_document(n, generate_phrase_text(n)) for n in range(100)),
        *edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        with_conflicting_columns(create_documents_df(spark, training))
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64 - 1, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(1.7, len(keys) - 1), 10**14)
    filter_words = build_filter_words(keys, quantise(counts))
    bloom_filter = LogFrequencyFilter(
        filter_words, np.array([0]), np.array([len(filter_words)])
    )
    levels = bloom_filter.levels(keys)
    true_levels = quantise(counts)
    assert (levels >= true_levels).all()
    assert (levels > true_levels).mean() < 0.01
    assert (bloom_filter.levels(absent_keys) > 0).mean() < 0.01
    assert np.abs(np.log(LEVEL_COUNTS[true_levels] / counts)).max() < math.log(1.25)
    assert filter_words.nbytes < keys.nbytes


@pytest.mark.parametrize("min_count", [1, 2])
def test_scores_match_reference_within_false_positive_tolerance(
    spark, training, min_count
):
    model = train_language_model(
        with_conflicting_columns(create_documents_df(spark, training)),
        SmoothingConfig(min_count=min_count),
    )
    rows = [*training, make_document(500, generate_phrase_text(500))]
    reference_model = ReferenceLanguageModel(
        [row["text"] for row in training], min_count
    )
    scored_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    assert model.totals.n_tokens == reference_model.n_tokens
    assert_same_rows(
        scored_df.drop("score"),
        [(row["doc_id"], *reference_model.base(row["text"])) for row in rows],
    )
    expected = sorted(reference_model.score(row["text"]) for row in rows)
    assert sorted(row["score"] for row in collect_dicts(scored_df)) == pytest.approx(
        expected, rel=0.02
    )


def test_singleton_ngrams_affect_score(spark):
    docs_df = create_documents_df(
        spark, [make_document(0, "a b c d e f"), make_document(1, "f e d c b a")]
    )
    scores = dict(
        score_texts(docs_df, train_language_model(docs_df.filter("doc_id = 0")))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] == pytest.approx(
        ReferenceLanguageModel(["a b c d e f"]).score("a b c d e f")
    )
    assert scores[0] > scores[1]


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    texts = [generate_phrase_text(seed) for seed in range(500, 520)]
    shuffled_texts = [
        " ".join(random.Random(0).sample(text.split(), 200)) for text in texts
    ]
    scored_df = score_texts(
        create_documents_df(
            spark,
            [make_document(n, text) for n, text in enumerate(texts + shuffled_texts)],
        ),
        model,
    )
    rows = sorted(collect_dicts(scored_df), key=lambda row: row["doc_id"])
    for original_row, shuffled_row in zip(rows[:20], rows[20:], strict=True):
        assert original_row["score"] > 0.5 * max(
            shuffled_row["score"], original_row["base_score"]
        )


def test_intermediate_count_merges_produce_same_model(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr("shelfwatch.llm.key_counts.FAN_OUT", 5)
    assert_same_rows(
        train_language_model(create_documents_df(spark, training)).shards, model.shards
    )


def test_scores_unchanged_when_model_exceeds_broadcast_limit(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr("shelfwatch.llm.language_model.TEXT_BYTES_PER_BLOCK", 100_000)
    docs_df = create_documents_df(
        spark, [*training, make_document(500, "quite unknown words")]
    )
    assert_same_rows(
        score_texts(docs_df, model, max_broadcast_bytes=0), score_texts(docs_df, model)
    )


def test_scores_unchanged_with_multipart_broadcast(spark, training, model, monkeypatch):
    docs_df = create_documents_df(
        spark, [*training, make_document(500, "quite unknown words")]
    )
    single_part_df = score_texts(docs_df, model)
    monkeypatch.setattr("shelfwatch.llm.model_shards.PART_BYTES", model.n_bytes // 5)
    assert_same_rows(score_texts(docs_df, model), single_part_df)


def test_scores_duplicate_rows_with_small_blocks_and_replicated_model(
    spark, model, monkeypatch
):
    docs_df = create_documents_df(
        spark,
        [
            *(make_document(n, generate_phrase_text(n)) for n in range(40)),
            *[make_document(None, generate_phrase_text(7))] * 200,
        ],
    )
    expected = collect_dicts(score_texts(docs_df, model))
    monkeypatch.setattr("shelfwatch.llm.language_model.TEXT_BYTES_PER_BLOCK", 10_000)
    monkeypatch.setattr("shelfwatch.llm.model_shards.TEXT_BYTES_PER_COPY", 10_000)
    monkeypatch.setattr("shelfwatch.llm.model_shards.PART_BYTES", model.n_bytes // 9)
    monkeypatch.setattr("shelfwatch.llm.ngrams.TOKENS_PER_STEP", 500)
    assert_same_rows(
        score_texts(docs_df, model, max_broadcast_bytes=0),
        [tuple(row.values()) for row in expected],
    )


@pytest.mark.parametrize("n_bytes", [8, 256, 65_528, 65_536, 3_000_000])
def test_workers_mmap_exact_broadcast_bytes(spark, n_bytes):
    payload = random.Random(n_bytes).randbytes(n_bytes)
    broadcast = spark.sparkContext.broadcast(PickleBuffer(bytearray(payload)))

    def inspect_broadcast(_: int) -> tuple[int, bool]:
        return crc32(mmap_broadcast(broadcast, n_bytes)), hasattr(broadcast, "_value")

    assert spark.sparkContext.range(1, numSlices=1).map(
        inspect_broadcast
    ).collect() == [(crc32(payload), False)]


@pytest.mark.parametrize(
    "values", [[], [0], [0, 255, 256], [1, 2**32, 2**63, 2**64 - 1]]
)
def test_pack_unpack_round_trip(values):
    numbers = np.array(values, np.uint64)
    assert unpack(pa.scalar(pack(numbers))).tolist() == values
    assert unpack_keys(pa.scalar(pack_keys(numbers))).tolist() == values


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1_000])
def test_empty_tables(spark, max_broadcast_bytes):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert (
        collect_dicts(
            score_texts(
                create_documents_df(spark, []), empty_model, max_broadcast_bytes
            )
        )
        == []
    )
    scored_df = score_texts(
        create_documents_df(spark, [make_document(1, "a b")]),
        empty_model,
        max_broadcast_bytes,
    )
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0)])


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    rows = [
        (row, crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in read_rows(small_dir, "documents")
    ]
    reference_model = ReferenceLanguageModel(
        [row["text"] for row, held_out in rows if not held_out]
    )
    scored_df = queries.language_model_scores(spark, small_dir)
    assert_same_rows(
        scored_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (
                row["doc_id"],
                held_out,
                reference_model.n_tokens,
                *reference_model.base(row["text"]),
            )
            for row, held_out in rows
        ],
    )
