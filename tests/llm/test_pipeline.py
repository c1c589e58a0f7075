"""Test the corpus pipeline stages and the CLI."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwatch.llm import recipe
from shelfwatch.llm.__main__ import main
from shelfwatch.llm.mixing import build_mixing_plan
from shelfwatch.sources.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts

MENU = "home shop basket help"
BANNER = "We use cookies."


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(("clean", n), 60) for n in range(120)}
    rows = [
        *(make_document(n, f"{MENU}\n{clean_texts[n]}", "site0") for n in range(20)),
        *(
            make_document(n, f"{clean_texts[n]}\n{BANNER}", f"site{n % 12}")
            for n in range(20, 44)
        ),
        *(
            make_document(n, clean_texts[n], f"site{n % 12}", "de")
            for n in range(44, 120)
        ),
        *(
            make_document(200 + n, generate_text("mirrored", 500) + " " * n, f"site{n}")
            for n in range(12)
        ),
        make_document(300, "buy now " * 40),
        # Exclude very long texts: they would dominate the token count and leave mixing no choice among the other documents.
        *(row for row in edge_case_documents() if len(row["text"] or "") < 1_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs_df, str(tmp_path)))
        assert name == "packing" or result.dtypes == docs_df.dtypes
        docs_df, outputs[name] = result, {
            row["doc_id"]: row.get("text") for row in collect_dicts(result)
        }

    assert 300 not in outputs["quality_rules"]
    assert (outputs["quality_rules"][0], outputs["quality_rules"][20]) == (
        clean_texts[0],
        f"{clean_texts[20]}\n{BANNER}",
    )
    assert outputs["line_dedup"].keys() == outputs["quality_rules"].keys()
    assert clean_texts.items() <= outputs["simhash_near_dedup"].items()
    assert outputs["simhash_near_dedup"].keys() & range(200, 212) == {200}
    assert set() < outputs["mixing"].keys() < outputs["simhash_near_dedup"].keys()
    assert outputs["packing"].keys() == outputs["mixing"].keys()


def run_stage_on_edge_cases(spark, name: str):
    return dict(corpus_pipeline.STAGES)[name](
        spark,
        with_conflicting_columns(create_documents_df(spark, edge_case_documents())),
        "",
    )


@pytest.mark.parametrize("name", ["quality_rules", "line_dedup", "simhash_near_dedup"])
def test_stage_keeps_only_expected_edge_case_rows(spark, name):
    rows = edge_case_documents()
    if name == "quality_rules":
        rows = [
            row
            for row in rows
            if len(set(words(row["text"]))) >= 10 and row["doc_id"] != 9_107
        ]
    elif name == "simhash_near_dedup":
        distinct_rows = [row for i, row in enumerate(rows) if row not in rows[:i]]
        rows = [
            row for row in distinct_rows if words(row["text"]) or row["doc_id"] == 9_100
        ]
    result = run_stage_on_edge_cases(spark, name).select(
        "doc_id", "text", "source", "removed"
    )
    assert_same_rows(
        result, [(row["doc_id"], row["text"], row["source"], "own") for row in rows]
    )


def test_mixing_keeps_edge_case_rows_sampled_by_plan(spark):
    plan_df = build_mixing_plan(
        create_documents_df(spark, edge_case_documents()),
        recipe.MIX_TARGETS,
        recipe.MIX_SAMPLE_FRACTION,
    )
    sampled_rows = [
        (row["doc_id"], row["lang"], len(words(row["text"])) + 1)
        for row in collect_dicts(run_stage_on_edge_cases(spark, "mixing"))
    ]
    assert sampled_rows
    assert_same_rows(
        plan_df.filter("sampled").select("doc_id", "lang", "n_tokens"), sampled_rows
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(str(recipe.tokenizer_path()))
    token_counts = [
        len(tokenizer.encode(row["text"] or "", add_special_tokens=False)) + 1
        for row in edge_case_documents()
    ]
    pieces = collect_dicts(run_stage_on_edge_cases(spark, "packing"))
    assert sorted(
        piece["doc_tokens"] for piece in pieces if piece["start"] == 0
    ) == sorted(token_counts)
    assert sum(piece["length"] for piece in pieces) == sum(token_counts)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
    )


def test_cli_commands_can_be_chained(spark, tmp_path):
    tables_dir = write_documents(
        tmp_path,
        [make_document(1, generate_text(1, 30)), make_document(2, "too short")],
    )
    main(
        [
            "filter",
            "--tables",
            tables_dir,
            "--output",
            f"{tables_dir}/filtered/documents.parquet",
        ]
    )
    main(
        [
            "pack",
            "--tables",
            f"{tables_dir}/filtered",
            "--output",
            f"{tables_dir}/sequences",
        ]
    )
    (sequence,) = collect_dicts(spark.read.parquet(f"{tables_dir}/sequences"))
    assert (
        len(sequence["ids"]),
        [piece["doc_id"] for piece in sequence["pieces"]],
    ) == (4 * 2_048, [1])
