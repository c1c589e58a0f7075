"""Test the quality rules against hand-computed examples and a pure Python reference."""

import re
from collections import Counter

from shelfwatch.llm import queries, queries_sql
from shelfwatch.llm.quality import (
    STATISTICS,
    QualityThresholds,
    filter_documents,
    evaluate_quality,
)
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_dicts, physical_plan

MENU = "home shop basket help contact imprint privacy terms jobs press"


def reference_quality_stats(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def templated_documents() -> list[dict]:
    """Return rows where the menu line appears in six documents from host a but only five from host b."""
    return [
        *(
            make_document(n, f"{MENU}\n{generate_text(n, 30)}\n\n  {MENU.upper()}\r")
            for n in range(4)
        ),
        make_document(4, f"{MENU}\n{generate_text(4, 9)}"),
        make_document(5, f"{MENU}\n{generate_text(5, 10)}"),
        *(
            make_document(10 + n, f"{MENU}\n{generate_text(n, 200)}", "b")
            for n in range(5)
        ),
        *(make_document(20 + n, generate_text("copied", 30)) for n in range(30)),
    ]


def test_edge_case_statistics_match_reference(spark, written_plans):
    rows = edge_case_documents()
    quality_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [(row["doc_id"], *reference_quality_stats(row["text"])) for row in rows]
    assert_same_rows(
        quality_df.select("doc_id", *STATISTICS, "base_failed", "kept"), expected
    )
    assert not re.search(
        "Python|Pandas|Arrow", " ".join([*written_plans, physical_plan(quality_df)])
    )


def test_allows_up_to_20_percent_repeated_words(spark):
    filler_words = [f"w{n}" for n in range(40)]
    rows = [
        make_document(n, " ".join(["a b c d e", *filler_words[:n], "a b c d e"]))
        for n in (39, 40)
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows)).select(
        "n_words", "n_repeat_words", "kept"
    )
    assert_same_rows(quality_df, [(49, 10, False), (50, 10, True)])


def test_counts_template_lines_per_host_and_duplicate_documents_once(spark):
    quality_df = evaluate_quality(
        create_documents_df(spark, templated_documents()),
        limits=QualityThresholds(max_repeat_percent=100),
    )
    changed_df = quality_df.where("n_removed_lines > 0 OR NOT kept").select(
        "doc_id", "n_removed_lines", "depleted", "kept"
    )
    assert_same_rows(
        changed_df,
        [
            *((n, 2, False, True) for n in range(4)),
            (4, 1, True, False),
            (5, 1, False, True),
        ],
    )


def test_large_host_template_line_must_exceed_relative_or_absolute_threshold(spark):
    docs_df = create_documents_df(
        spark,
        [
            make_document(n, f"{generate_text(n, 20)}\n{MENU if n < 7 else n}")
            for n in range(700)
        ],
    )
    assert evaluate_quality(docs_df).where("n_removed_lines > 0").count() == 0
    assert (
        evaluate_quality(docs_df, limits=QualityThresholds(max_line_documents=6))
        .where("n_removed_lines > 0")
        .count()
        == 7
    )


def test_filter_removes_lines_and_documents_without_broadcasts(
    spark, without_broadcasts
):
    rows = [*templated_documents(), templated_documents()[0], *edge_case_documents()]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = filter_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    cleaned_texts = {n: f"{generate_text(n, 30)}\n" for n in range(4)} | {
        5: generate_text(5, 10)
    }
    expected = [
        (
            row["doc_id"],
            text := cleaned_texts.get(row["doc_id"], row["text"]),
            len(text),
            "own",
        )
        for row in rows
        if reference_quality_stats(row["text"])[-1] and row["doc_id"] != 4
    ]
    assert_same_rows(filtered_df.select("doc_id", "text", "n_chars", "kept"), expected)


def test_empty_table(spark):
    assert collect_dicts(evaluate_quality(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", queries_sql.QUALITY_VERDICTS)
    assert_same_rows(queries.quality_verdicts(spark, sample_dir), expected)
