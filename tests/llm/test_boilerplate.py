"""Test line deduplication based on the number of distinct sites that contain each line."""

import random

import pytest

import corpus_pipeline
from shelfwatch.llm import queries, queries_sql
from shelfwatch.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts

BANNER = "We use cookies."


def test_site_threshold_is_exact_despite_approximate_sketches(spark):
    occurrences_df = spark.range(0, 2_000, 5).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS site"
    )
    hashed_df = occurrences_df.selectExpr(
        "line_hash", "xxhash64(line_hash, site) AS site_hash", "site AS id_hash"
    )
    assert_same_rows(
        find_boilerplate_lines(hashed_df, 1_000), [(n,) for n in range(1_000, 2_000, 5)]
    )


def test_threshold_counts_distinct_sites_not_documents(spark, without_broadcasts):
    def make_body(site: int) -> str:
        return f"{generate_text(site, 20)}\n\n{'on nine sites' if site else ''}"

    banner_rows = [
        make_document(
            n,
            f"{BANNER}\n{make_body(n)}\n\t{BANNER.upper()} ",
            f"site{n}" if n else None,
        )
        for n in range(10)
    ]
    other_rows = [
        *(
            make_document(100 + n, f"on one site only\n{generate_text((n, 1), 9)}")
            for n in range(40)
        ),
        *edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*banner_rows, banner_rows[3], make_document(None, BANNER), *other_rows],
        )
    )
    cleaned_df = remove_boilerplate(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        *((n, make_body(n), len(make_body(n))) for n in (*range(10), 3)),
        (None, "", 0),
        *((row["doc_id"], row["text"], row["n_chars"]) for row in other_rows),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize("length", [29, 299, 300])
def test_leaves_exact_duplicates_of_any_length_for_near_dedup(spark, length):
    duplicates_df = create_documents_df(
        spark,
        [
            make_document(n, generate_text("mirrored", 100)[:length], f"site{n}")
            for n in range(10)
        ],
    )
    assert_same_rows(remove_boilerplate(duplicates_df), duplicates_df)


def test_keeps_one_copy_of_syndicated_article_and_removes_banner(spark, tmp_path):
    article = "\n".join(generate_text(("article", line), 80) for line in range(8))
    rows = [
        *(
            make_document(n, f"By desk{n}\n{article}\n{BANNER}", f"site{n}")
            for n in range(10)
        ),
        *(
            make_document(100 + n, f"{generate_text(n, 20)}\n{BANNER}", f"site{n}")
            for n in range(10)
        ),
    ]
    expected = [
        (0, f"By desk0\n{article}"),
        *((100 + n, generate_text(n, 20)) for n in range(10)),
    ]
    tables_dir = write_documents(tmp_path, rows)
    cleaned_df = queries.boilerplate_removed(spark, tables_dir)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [*expected, *((n, f"By desk{n}") for n in range(1, 10))],
    )
    assert_same_rows(
        cleaned_df, run_sql(tables_dir, "documents", queries_sql.BOILERPLATE_REMOVED)
    )
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, create_documents_df(spark, rows), tables_dir
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_removes_long_footer_from_short_texts_when_shared_with_articles(spark):
    footer = generate_text("footer", 200)
    bodies = {n: generate_text(n, 4 if n < 12 else 60) for n in range(24)}
    rows = [
        make_document(n, f"{text}\n{footer}", f"site{n % 12}")
        for n, text in bodies.items()
    ]
    rows.append(make_document(30, footer, "site0"))
    assert_same_rows(
        remove_boilerplate(create_documents_df(spark, rows)).select("doc_id", "text"),
        [*bodies.items(), (30, "")],
    )


def reference_boilerplate_removal(rows: list[dict], min_sites: int) -> list[tuple]:
    def normalize(line: str) -> tuple[str, ...]:
        return tuple(words(line.lower()))

    lines_by_doc = {
        row["doc_id"]: [
            normalize(line) for line in row["text"].split("\n") if words(line)
        ]
        for row in rows
    }

    def count_sites(line: tuple, docs: list[dict]) -> int:
        return len(
            {row["source"] for row in docs if line in lines_by_doc[row["doc_id"]]}
        )

    def count_words(doc_id: int, selected_lines: set) -> int:
        return sum(len(line) for line in lines_by_doc[doc_id] if line in selected_lines)

    all_lines = {line for doc_lines in lines_by_doc.values() for line in doc_lines}
    shared_lines = {line for line in all_lines if count_sites(line, rows) >= min_sites}
    content_rows = [
        row
        for row in rows
        if count_words(row["doc_id"], all_lines - shared_lines)
        >= max(10, count_words(row["doc_id"], all_lines) / 5)
    ]
    body_lines = {
        line
        for line in shared_lines
        if count_sites(line, [row for row in rows if row not in content_rows])
        > count_sites(line, content_rows)
    }
    canonical_doc_ids = {
        line: min(
            (-count_words(n, body_lines), n)
            for n in lines_by_doc
            if line in lines_by_doc[n]
        )[1]
        for line in body_lines
    }
    assert set() < body_lines < shared_lines
    result = []
    for row in rows:
        removed_lines = {
            line
            for line in shared_lines
            if lines_by_doc.get(canonical_doc_ids.get(line))
            != lines_by_doc[row["doc_id"]]
        }
        result.append(
            (
                row["doc_id"],
                "\n".join(
                    line
                    for line in row["text"].split("\n")
                    if normalize(line) not in removed_lines
                ),
            )
        )
    return result


def test_random_documents_match_reference(spark, without_broadcasts):
    rng, rows = random.Random(6), []
    for n in range(150):
        article_id = rng.randrange(4) if n % 2 else 10 + n
        lines = [
            generate_text((article_id, line), 12)
            for line in range(4)
            if rng.random() < 0.8
        ]
        lines += rng.sample(
            [BANNER, BANNER.upper(), " ", f"menu  {n % 5}", f"By {n}"], rng.randrange(3)
        )
        rows.append(make_document(n, "\n".join(lines), rng.choice([None, *"abcdef"])))
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=4)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), reference_boilerplate_removal(rows, 4)
    )


def test_empty_table(spark):
    assert collect_dicts(remove_boilerplate(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", queries_sql.BOILERPLATE_REMOVED)
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_rows(queries.boilerplate_removed(spark, sample_dir), expected)
