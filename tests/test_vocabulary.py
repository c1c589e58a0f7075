"""Term frequencies are computed per batch of titles. Test titles are synthetic."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from shelfwatch.ml import features
from tests.support import physical_plan, collect_tuples

TOKENIZED_TITLES = [
    ["ssd", "ssd", "ssd"],
    [],
    ["ноутбук"],
    ["ssd", "512"],
    ["512", "ssd", "512"],
    [],
    ["ноутбук", "ssd"],
]


@pytest.mark.parametrize(
    ("titles", "n_tasks"),
    [(TOKENIZED_TITLES, 1), (TOKENIZED_TITLES, 7), ([[], []], 1), ([], 1)],
)
def test_counts_terms_without_explode(spark, titles, n_tasks):
    documents_df = spark.createDataFrame(
        [(words,) for words in titles], "words array<string>"
    ).repartition(n_tasks)
    terms_per_title = [[*words, *map(" ".join, pairwise(words))] for words in titles]
    n_occurrences = Counter(term for terms in terms_per_title for term in terms)
    n_docs = Counter(term for terms in terms_per_title for term in set(terms))
    expected_terms = sorted(
        sorted(n_occurrences, key=lambda term: (-n_occurrences[term], term))[:5]
    )

    top_terms_df = features.compute_top_terms(documents_df, 5)
    assert "Generate" not in physical_plan(top_terms_df)
    idf = {
        term: pytest.approx(math.log((1 + len(titles)) / (1 + n_docs[term])) + 1)
        for term in expected_terms
    }
    assert sorted(collect_tuples(top_terms_df)) == [
        (term, index, n_occurrences[term], n_docs[term], idf[term])
        for index, term in enumerate(expected_terms)
    ]
