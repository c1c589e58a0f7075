"""Test the source divergence audit against pure Python and SQL reference implementations."""

import re
from collections import Counter

import pytest

from shelfwatch.llm import queries, queries_sql
from shelfwatch.llm.divergence import CubeConfig, audit_sources
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, group_by


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_term_distribution(
    rows: list[dict], vocabulary: list[str]
) -> tuple[dict[str, int], Counter]:
    counts = Counter(term for row in rows for term in extract_terms(row["text"]))
    smoothed_total = sum(counts[term] + 1 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 1) // smoothed_total for term in vocabulary
    }, counts


def reference_divergence(rows: list[dict], n_terms: int) -> list[tuple]:
    result = []
    for lang, lang_rows in group_by(rows, lambda row: row["lang"] or "").items():
        doc_frequencies = Counter(
            term for row in lang_rows for term in set(extract_terms(row["text"]))
        )
        vocabulary = [
            term for term, n_documents in doc_frequencies.items() if n_documents >= 3
        ]
        baseline, _ = compute_term_distribution(lang_rows, vocabulary)
        source_stats = {
            name: compute_term_distribution(source_rows, vocabulary)
            for name, source_rows in group_by(
                lang_rows, lambda row: row["source"] or ""
            ).items()
        }
        for source, (p, counts) in source_stats.items():
            other_distributions = {
                name: q for name, (q, _) in source_stats.items() if name != source
            }
            pair_scores = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for name, q in other_distributions.items()
            }
            term_scores = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocabulary
                if counts[t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, n_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return result


def mixed_corpus() -> list[dict]:
    return [
        *(
            make_document(
                n,
                generate_text(n, 40),
                f"site{n % 11}" if n % 3 else "hot",
                "de" if n % 4 else "en",
            )
            for n in range(200)
        ),
        *(
            make_document(300 + n, "Été ÉTÉ a1b A_B \uffff 😀 tie", source, "fr")
            for n, source in enumerate("xyz\uffff😀")
        ),
        *(
            make_document(400 + n, text, f"bare{n}", lang)
            for n, text in enumerate([None, "12 3"])
            for lang in ("de", "xx")
        ),
        make_document(500, "alone alone alone", "only", "yy"),
        *edge_case_documents(),
    ]


def test_matches_hand_computed_example(spark):
    # The smoothed probabilities of 'a' and 'b' are 3/4 and 1/4 in x, 1/2 each in y, and 2/3 and 1/3 across the language.
    rows = [
        make_document(1, "a A a a a b rare", "x"),
        make_document(2, "a b", "y"),
        make_document(3, "b, a!", "y"),
    ]
    expected = [
        ("en", "x", "pair", "y", 2 * 124_999_999, 1),
        ("en", "y", "pair", "x", 83_333_333 + 249_999_999, 1),
        ("en", "x", "term", "a", 10_416_666, 1),
        ("en", "y", "term", "b", 83_333_333, 1),
    ]
    assert_same_rows(audit_sources(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "cube",
    [
        CubeConfig(),
        CubeConfig(groups_per_block=3, terms_per_block=40),
        CubeConfig(1, 10**6),
    ],
)
def test_matches_reference_across_cube_block_sizes(spark, cube):
    rows = mixed_corpus()
    result = audit_sources(
        with_conflicting_columns(create_documents_df(spark, rows)), n_terms=7, cube=cube
    )
    assert_same_rows(result, reference_divergence(rows, 7))


def test_query_matches_reference_sql_on_edge_cases_without_broadcasts(
    spark, tmp_path, without_broadcasts
):
    tables_dir = write_documents(tmp_path, mixed_corpus())
    expected = run_sql(tables_dir, "documents", queries_sql.SOURCE_DIVERGENCE)
    assert_same_rows(queries.source_divergence(spark, tables_dir), expected)


def test_empty_table(spark):
    assert collect_dicts(audit_sources(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.source_divergence(spark, sample_dir)
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        result, run_sql(sample_dir, "documents", queries_sql.SOURCE_DIVERGENCE)
    )
