"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, which is materialized to shared storage first, so losing an
executor recomputes at most part of one stage. Every stage processes texts of any length without truncation, accepts
null and duplicate ids, and returns no rows for empty input. All but the last pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shelfwatch.llm import recipe
from shelfwatch.llm.boilerplate import remove_boilerplate
from shelfwatch.llm.documents import ensure_parallelism
from shelfwatch.llm.mixing import mix_documents
from shelfwatch.llm.packing import pack_pieces
from shelfwatch.llm.quality import filter_documents
from shelfwatch.llm.simhash import drop_near_duplicates
from shelfwatch.llm.tokens import tokenize_into_pieces
from shelfwatch.sources.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source template lines, and drop documents that are short, repetitive or depleted by the removal.

    Null and empty texts count as too short. A null source is its own group, and duplicate rows get the same result.
    """
    return filter_documents(ensure_parallelism(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that this reduces to fewer than ten words.

    A syndicated article is retained in one text, whose exact duplicates are left to the next stage. Null and empty
    texts pass through, a null source is its own group, and duplicate rows are edited identically.
    """
    return remove_boilerplate(ensure_parallelism(docs), drop_depleted=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target shares by source, language and topic.

    A null or empty text counts as one token. A null source gets its own share, a null language is grouped with the
    languages that have no share of their own, and duplicate rows are sampled together.
    """
    return mix_documents(
        ensure_parallelism(docs), recipe.MIX_TARGETS, recipe.MIX_SAMPLE_FRACTION
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids, checksum and sequence position.

    A null or empty text yields only the end-of-document token, and each duplicate row is packed separately.
    """
    sequence_length = recipe.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        ensure_parallelism(docs),
        recipe.tokenizer_path(),
        recipe.END_OF_DOCUMENT,
        sequence_length,
    )
    return pack_pieces(pieces, sequence_length).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
