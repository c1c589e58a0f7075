"""Named queries. Each applies one operator, with production settings, to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, lit, sha2

from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm import recipe
from shelfwatch.llm.alignment import align_tokenizers
from shelfwatch.llm.boilerplate import remove_boilerplate
from shelfwatch.llm.decontamination import find_contamination
from shelfwatch.llm.divergence import audit_sources
from shelfwatch.llm.documents import ensure_parallelism
from shelfwatch.llm.language_model import score_texts, train_language_model
from shelfwatch.llm.mixing import build_mixing_plan
from shelfwatch.llm.packing import pack_pieces
from shelfwatch.llm.quality import evaluate_quality
from shelfwatch.llm.search import quantise_vector, top_k_search
from shelfwatch.llm.sharding import shard_documents
from shelfwatch.llm.simhash import near_duplicate_groups
from shelfwatch.llm.tokens import tokenize_into_pieces
from shelfwatch.llm.toxicity import score_documents, train_chain
from shelfwatch.llm.url_filter import classify_urls


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, with enough partitions to use the available cores."""
    return ensure_parallelism(_read_table(spark, data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics, and flag documents that are too short, repetitive or mostly template lines."""
    return evaluate_quality(read_corpus(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, and list each document's position and checksum."""
    return shard_documents(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        recipe.N_SHARDS,
    ).select(
        "doc_id",
        "size",
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling probabilities that meet the source, language and topic targets, and flag the sampled documents."""
    return build_mixing_plan(
        read_corpus(spark, data_dir), recipe.MIX_TARGETS, recipe.MIX_SAMPLE_FRACTION
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, by inner product of integer-quantised vectors."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", recipe.VECTOR_SCALE).alias("vector")
    )
    is_query = col("vec_id") % recipe.QUERY_STRIDE == 0
    return top_k_search(vectors.filter(is_query), vectors, recipe.N_NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document without the lines that many sources share."""
    return remove_boilerplate(read_corpus(spark, data_dir), count_as="n_removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain for junk and toxicity on the labelled documents, and score all documents with it."""
    docs = read_corpus(spark, data_dir)
    chain = recipe.TOXICITY_CHAIN
    labels = _read_table(spark, data_dir, "labels").select(
        "doc_id", *(expr(label).alias(category) for category, label in chain.items())
    )
    scored_df = score_documents(docs, train_chain(docs, labels, list(chain)))
    return scored_df.select("doc_id", "toxic", "toxic_probability", "junk_probability")


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and list each piece's position and the checksum of its token ids."""
    docs = read_corpus(spark, data_dir)
    tokenizer = recipe.tokenizer_path(tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer, recipe.END_OF_DOCUMENT, recipe.SEQUENCE_TOKENS
    )
    checksums_df = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums_df, recipe.SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation in the link graph."""
    return classify_urls(_read_table(spark, data_dir, "pages"), recipe.URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an n-gram model with one seventh of the documents held out, and score all documents with it."""
    docs = read_corpus(spark, data_dir)
    held_out = expr(recipe.HOLDOUT_CONDITION)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source and language, rank the most divergent other sources and its most overrepresented terms."""
    return audit_sources(read_corpus(spark, data_dir))


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on every document, and weight the alignment links by document frequency."""
    paths = (
        recipe.tokenizer_path(tokenizer_dir, name) for name in recipe.ALIGNED_TOKENIZERS
    )
    aligned = align_tokenizers(
        read_corpus(spark, data_dir), *paths, store_as=lambda groups: sha2(groups, 256)
    )
    return aligned.documents.selectExpr(
        "* EXCEPT (groups)", "IF(n_groups > 0, groups, '') AS groups_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and hash the matching item ids."""
    return find_contamination(
        read_corpus(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
