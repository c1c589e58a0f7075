"""Apply one corpus operator, with production settings, from the command line."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import queries, recipe
from shelfwatch.llm.boilerplate import remove_boilerplate
from shelfwatch.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    leaked_items,
)
from shelfwatch.llm.mixing import mix_documents
from shelfwatch.llm.packing import assemble_sequences, pack_pieces
from shelfwatch.llm.quality import filter_documents
from shelfwatch.llm.sharding import write_shards
from shelfwatch.llm.simhash import drop_near_duplicates
from shelfwatch.llm.tokens import tokenize_into_pieces
from shelfwatch.session import build_session


def _build_sequences(docs: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, recipe.tokenizer_path(), recipe.END_OF_DOCUMENT, recipe.SEQUENCE_TOKENS
    )
    return assemble_sequences(
        pack_pieces(pieces, recipe.SEQUENCE_TOKENS), recipe.SEQUENCE_TOKENS
    )


def _run_with_benchmark(
    step: Callable[..., DataFrame], spark: SparkSession, tables: str
) -> DataFrame:
    return step(
        queries.read_corpus(spark, tables),
        queries.read_corpus(spark, tables, "benchmark"),
    )


# TRANSFORMS map documents to documents or training sequences; REPORTS read their inputs from a directory of tables.
TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "filter": filter_documents,
    "dedup-lines": remove_boilerplate,
    "dedup": drop_near_duplicates,
    "mix": lambda docs: mix_documents(
        docs, recipe.MIX_TARGETS, recipe.MIX_SAMPLE_FRACTION
    ),
    "pack": _build_sequences,
}
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "judge": queries.quality_verdicts,
    "judge-urls": queries.url_verdicts,
    "score-toxicity": queries.toxicity_scores,
    "score-language": queries.language_model_scores,
    "search": queries.nearest_neighbours,
    "audit-sources": queries.source_divergence,
    "align-tokens": queries.token_alignment,
    "find-contamination": queries.benchmark_contamination,
    "decontaminate": partial(_run_with_benchmark, drop_contaminated),
    "cut-contamination": partial(_run_with_benchmark, cut_contamination),
    "leaked-items": partial(_run_with_benchmark, leaked_items),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfwatch.llm", description=__doc__
    )
    parser.add_argument("step", choices=[*TRANSFORMS, "shard", *REPORTS])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and the step's other tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--shards",
        type=int,
        default=recipe.N_SHARDS,
        help="how many shards (default: %(default)s)",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.step in REPORTS:
        REPORTS[args.step](spark, args.tables).write.parquet(args.output)
    elif args.step in TRANSFORMS:
        TRANSFORMS[args.step](queries.read_corpus(spark, args.tables)).write.parquet(
            args.output
        )
    else:
        write_shards(queries.read_corpus(spark, args.tables), args.output, args.shards)


if __name__ == "__main__":
    main()
