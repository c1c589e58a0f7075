"""Test the prefix-filtered join against a brute-force passage-to-window comparison. All benchmark items are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwatch.llm import decontamination, queries, queries_sql
from shelfwatch.llm.__main__ import main
from shelfwatch.llm.decontamination import (
    OverlapConfig,
    cut_contamination,
    drop_contaminated,
    find_contamination,
    leaked_items,
)
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, read_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "How many legs do 3 spiders and 2 beetles have in all?"


def meets_overlap_threshold(
    passage: list[str], window: list[str], overlap: OverlapConfig
) -> bool:
    size = min(overlap.shingle_words, len(window))
    offsets = range(len(window) - size + 1)
    n_matched = sum(
        any(
            passage[passage_pos : passage_pos + size]
            == window[window_pos : window_pos + size]
            for passage_pos in offsets
            if abs(passage_pos - window_pos) <= overlap.max_shift
        )
        for window_pos in offsets
    )
    return 100 * n_matched >= overlap.min_percent * len(offsets)


def reference_contamination(
    text: str, items: list[tuple], overlap: OverlapConfig
) -> tuple:
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        width = min(overlap.window_words or len(item_words), len(item_words))
        for item_start in range(len(item_words) - width + 1):
            for start in range(len(words) - width + 1):
                if meets_overlap_threshold(
                    words[start : start + width],
                    item_words[item_start : item_start + width],
                    overlap,
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(str(item_id))
    starts = sorted(n for n in hit_positions if n - 1 not in hit_positions)
    ends = sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions)
    spans = [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]
    return len(words), len(hit_positions), spans, sorted(matched_ids)


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(6, 2, 60, 1), OverlapConfig(None, 3, 50, 20)],
)
def test_finds_all_matches_with_small_vocabulary(
    spark, monkeypatch, without_broadcasts, overlap
):
    monkeypatch.setattr(decontamination, "SCREEN_WORDS", 4)
    rng = random.Random(13)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices("abcde", [9, 5, 3, 1, 0.3], k=n_words))

    items = [
        (n, random_text(length))
        for n, length in enumerate([4, 7, 9, 10, 10, 11, 12, 14, 16])
    ]
    items += [(9, "e"), (10, "d c"), (11, items[5][1]), (3, "a " * 12)]
    texts = [
        f"{random_text(n % 9)} {rng.choice(items)[1][2 * (n % 3) :] * (n % 2)} {random_text(n % 14)}"
        for n in range(90)
    ]
    docs_df = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    result = find_contamination(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), overlap
    )
    assert_same_rows(
        result,
        [
            (n, *reference_contamination(text, items, overlap))
            for n, text in enumerate(texts)
        ],
    )


def test_ignores_case_and_punctuation_and_preserves_clean_rows(spark, written_plans):
    contaminated_row = make_document(
        1,
        f"{generate_text(1, 30_000)}\nHOW many legs -- do 3 spiders, and 2\tbeetles have?",
    )
    clean_rows = [make_document(2, QUESTION.replace("3", "4")), *edge_case_documents()]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [contaminated_row, contaminated_row, *clean_rows])
    )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(pa.table({"item_id": [7], "text": [QUESTION]}))
    )
    result = find_contamination(docs_df, benchmark_df)
    assert result.count() == len(clean_rows) + 2
    assert_same_rows(
        result.filter("n_hit > 0"),
        [(1, 30_010, 10, [{"start": 30_000, "end": 30_010}], ["7"])] * 2,
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(create_documents_df(spark, clean_rows)),
    )
    assert not any(
        "NestedLoop" in plan or "Cartesian" in plan for plan in written_plans
    )


def test_query_matches_reference_sql_on_edge_case_documents_and_items(spark, tmp_path):
    items = [
        (1, None),
        (2, " ?! "),
        (None, "one"),
        (10, "TWO words"),
        (9, "two, words"),
        (9, "two, words"),
    ]
    items += [
        (3, "x " * 11),
        (4, "İİİ ẞ σας"),
        (5, "İİİ ẞ ΣΑΣ"),
        (6, generate_text("twice", 40)),
        (6, generate_text("no id", 12)),
    ]
    benchmark = pa.Table.from_pylist(
        [{"item_id": item_id, "text": text} for item_id, text in items]
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    tables_dir = write_documents(tmp_path, edge_case_documents())
    expected = run_sql(
        tables_dir, "documents benchmark", queries_sql.BENCHMARK_CONTAMINATION
    )
    assert sum(expected["contaminated"].to_pylist()) == 7
    assert_same_rows(queries.benchmark_contamination(spark, tables_dir), expected)


def test_cut_removes_only_matched_spans_without_creating_new_matches(spark):
    head, tail = QUESTION[:26], QUESTION[27:]
    expected_by_input = {
        f"¿ Quiz:\n«  {QUESTION.upper()} » Été 😀": "¿ Quiz:\n«  […]? » Été 😀",
        f"{QUESTION} Then, AGAIN: {QUESTION[:-1]}": "[…]? Then, AGAIN: […]",
        f"{head} {QUESTION} {tail}": f"{head} […]? {tail}",
        f"{generate_text(1, 30_000)} {QUESTION} {QUESTION}": f"{generate_text(1, 30_000)} […]?",
    }
    docs_df, expected_df = (
        with_conflicting_columns(
            create_documents_df(
                spark,
                [make_document(None, text) for text in texts] * 2
                + edge_case_documents(),
            )
        )
        for texts in (expected_by_input.keys(), expected_by_input.values())
    )
    assert_same_rows(
        cut_contamination(
            docs_df, spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA)
        ),
        expected_df,
    )


def test_cut_command_decontaminates_corpus_and_removes_only_matched_words(
    spark, sample_dir, tmp_path
):
    main(["cut-contamination", "--tables", sample_dir, "--output", f"{tmp_path}/cut"])
    pq.write_table(pq.read_table(f"{tmp_path}/cut"), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    before, after = (
        run_sql(
            str(tables_dir), "documents benchmark", queries_sql.BENCHMARK_CONTAMINATION
        ).to_pylist()
        for tables_dir in (sample_dir, tmp_path)
    )
    marker_counts = {
        row["doc_id"]: (row["text"] or "").count("[…]")
        for row in read_rows(tmp_path, "documents")
    }
    assert any(marker_counts.values()) and not any(row["contaminated"] for row in after)
    remaining_word_counts = {
        row["doc_id"]: row["n_words"] - marker_counts[row["doc_id"]] for row in after
    }
    assert remaining_word_counts == {
        row["doc_id"]: row["n_words"] - row["n_hit"] for row in before
    }


def test_reports_leaked_window_and_document_counts_per_item(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, "x " * 30),
        (3, "never seen"),
        (4, None),
        (None, "spiders"),
    ]
    texts = [
        QUESTION,
        f"{QUESTION} {QUESTION}",
        QUESTION[4:],
        "X, " * 11,
        "spiders",
        None,
    ]
    docs_df = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)] * 2
    )
    report_df = leaked_items(
        docs_df,
        spark.createDataFrame([*items, (5, f"Tell me: {QUESTION}")], ITEMS_SCHEMA),
    )
    expected = [
        ("1", 3, 3, 3),
        ("2", 1, 1, 1),
        ("3", 1, 0, 0),
        ("4", 0, 0, 0),
        (None, 1, 1, 4),
        ("5", 5, 3, 3),
    ]
    assert_same_rows(report_df, expected)


def test_empty_tables(spark):
    assert (
        collect_dicts(
            cut_contamination(
                create_documents_df(spark, []), spark.createDataFrame([], ITEMS_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_dicts(
            leaked_items(
                create_documents_df(spark, []), spark.createDataFrame([], ITEMS_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_dicts(
            find_contamination(
                create_documents_df(spark, []),
                spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA),
            )
        )
        == []
    )
    result = find_contamination(
        create_documents_df(spark, [make_document(1, QUESTION)]),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert_same_rows(result, [(1, 12, 0, [], [])])


def test_rejects_invalid_overlap_config():
    for kwargs in (
        {"window_words": 0},
        {"shingle_words": 0},
        {"min_percent": 0},
        {"max_shift": -1},
    ):
        with pytest.raises(ValueError, match="percentage"):
            OverlapConfig(**kwargs)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir, "documents benchmark", queries_sql.BENCHMARK_CONTAMINATION
    )
    result = queries.benchmark_contamination(spark, sample_dir)
    assert (
        any(expected["contaminated"].to_pylist())
        and result.columns == expected.column_names
    )
    assert_same_rows(result, expected)
