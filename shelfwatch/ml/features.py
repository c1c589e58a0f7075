"""Listing features for the segment model: twelve numeric features and TF-IDF weights of frequent title terms."""

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    regexp_replace,
    struct,
)

from shelfwatch.config.rules import BUDGET, LUXURY, PREMIUM, Keyword
from shelfwatch.functions.json_values import typed_literal
from shelfwatch.functions.text import (
    count_characters,
    sql_text,
    unigrams_and_bigrams_sql,
    tokens_sql,
)
from shelfwatch.ml import term_batches
from shelfwatch.sources.tables import collect_settings

VOCABULARY_SIZE = 50
TITLE_SQL = "concat_ws(' ', platform, name)"

FLAGGED_PLATFORMS = ("avito", "ozon", "citilink", "wildberries")
KEYWORD_FLAGS = {
    "keyword_luxury": LUXURY,
    "keyword_premium": PREMIUM,
    "keyword_budget": BUDGET,
}
NUMERIC_FEATURES = (
    "price",
    *(f"platform_{platform}" for platform in FLAGGED_PLATFORMS),
    "name_length",
    "digit_count",
    "uppercase_count",
    "has_price",
    *KEYWORD_FLAGS,
)

# Decimal digits of any script, superscript digits and subscript digits.
DIGITS = r"\p{Nd}⁰¹²³⁴-⁹₀-₉"

# Maps each term to its inverse document frequency (IDF), in code-point order.
Vocabulary = Mapping[str, float]


def with_numeric_features(
    df: DataFrame, keywords: Sequence[Keyword], amount_col: str = "amount"
) -> DataFrame:
    """Add ``numeric``, a struct of the ``NUMERIC_FEATURES``. Requires ``platform``, ``name`` and ``amount_col``."""

    def contains_keyword_sql(segment: str) -> str:
        conditions = (
            f"contains(_lowered, {sql_text(rule.keyword)})"
            for rule in keywords
            if rule.segment == segment
        )
        return " OR ".join(conditions) or "false"

    numeric_features = struct(
        expr(f"greatest({amount_col}, 0) AS price"),
        *(
            expr(f"int(platform <=> '{platform}') AS platform_{platform}")
            for platform in FLAGGED_PLATFORMS
        ),
        expr("length(_name) AS name_length"),
        count_characters(regexp_replace("_name", r"\P{N}+", ""), DIGITS).alias(
            "digit_count"
        ),
        count_characters("_name", r"\p{IsUppercase}").alias("uppercase_count"),
        expr(f"int(greatest({amount_col}, 0) > 0) AS has_price"),
        *(
            expr(f"int({contains_keyword_sql(segment)}) AS {flag}")
            for flag, segment in KEYWORD_FLAGS.items()
        ),
    )
    normalized_df = df.selectExpr(
        "*", "coalesce(name, '') AS _name", "lower(coalesce(name, '')) AS _lowered"
    )
    return normalized_df.withColumn("numeric", numeric_features).drop(
        "_name", "_lowered"
    )


def tokenize_title() -> Column:
    """Return the tokens of ``platform`` and ``name``."""
    return expr(tokens_sql(TITLE_SQL))


def extract_title_terms(title_sql: str = TITLE_SQL) -> Column:
    """Return the unigrams and bigrams of a SQL string expression, by default ``platform`` and ``name``."""
    return expr(unigrams_and_bigrams_sql(title_sql))


def compute_top_terms(
    documents: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms in ``words``, with ``term_index``, counts and smoothed ``idf``."""
    # Pickle the helper module by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(term_batches)
    return (
        documents.select("words")
        .mapInArrow(
            term_batches.term_counts, "term string, n_occurrences bigint, n_docs bigint"
        )
        .groupBy("term")
        .agg(expr("sum(n_occurrences) AS n_occurrences"), expr("sum(n_docs) AS n_docs"))
        .orderBy(expr("term <> ''"), desc("n_occurrences"), "term")
        .limit(vocab_size + 1)
        .selectExpr(
            "term",
            "row_number() OVER (ORDER BY term) - 2 AS term_index",
            "n_occurrences",
            "n_docs",
            "ln((1 + max(n_docs) OVER ()) / (1 + n_docs)) + 1 AS idf",
        )
        .filter("term <> ''")
    )


def fit_vocabulary(
    documents: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> Vocabulary:
    """Collect the result of :func:`compute_top_terms` into a term-to-IDF mapping."""
    return dict(
        sorted(
            (row.term, row.idf)
            for row in compute_top_terms(documents, vocab_size).collect()
        )
    )


def with_term_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``term_counts``, a vector with the frequency of each vocabulary term in ``terms``."""
    if not vocabulary:
        return documents.withColumn(
            "term_counts", array_to_vector(expr("CAST(array() AS array<double>)"))
        )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "terms", "term_counts"
    )
    return vectorizer.transform(documents)


def with_term_weights(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``term_counts`` and ``term_weights``, the L2-normalized TF-IDF vector."""
    counts_df = with_term_counts(documents, vocabulary)
    if not vocabulary:
        return counts_df.withColumn("term_weights", col("term_counts"))
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(list(vocabulary.values())),
        inputCol="term_counts",
        outputCol="_weighted",
    )
    normalizer = Normalizer(inputCol="_weighted", outputCol="term_weights")
    return normalizer.transform(idf_scaler.transform(counts_df)).drop("_weighted")


def explode_term_weights(
    documents: DataFrame, vocabulary: Vocabulary, key_col: str
) -> DataFrame:
    """Return one row per document and vocabulary term it contains, with its ``tf`` and TF-IDF ``weight``."""
    arrays_df = with_term_weights(documents, vocabulary).select(
        key_col,
        typed_literal(list(vocabulary), "array<string>").alias("term"),
        vector_to_array(col("term_counts")).alias("tf"),
        vector_to_array(col("term_weights")).alias("weight"),
    )
    exploded_df = arrays_df.selectExpr(
        key_col, "inline(filter(arrays_zip(term, tf, weight), cell -> cell.tf > 0))"
    )
    return exploded_df.selectExpr(key_col, "term", "bigint(tf) AS tf", "weight")


def compute_training_stats(examples: DataFrame) -> tuple[dict[str, int], float, float]:
    """Compute per-segment example counts and the overall price mean and population standard deviation in one scan.

    Segments are sorted in code-point order. Null and negative prices are treated as 0.
    """
    agg_exprs = "count(*)", "avg(greatest(price, 0))", "stddev_pop(greatest(price, 0))"
    rows = collect_settings(
        examples.rollup("segment").agg(*map(expr, agg_exprs)), "distinct labels"
    )
    stats_by_segment = {segment: stats for segment, *stats in rows}
    _, mean, stddev = stats_by_segment.pop(None, (0, 0.0, 0.0))
    return (
        {segment: stats_by_segment[segment][0] for segment in sorted(stats_by_segment)},
        mean,
        stddev,
    )


def encode_label(labels: Sequence[str]) -> Column:
    """Return the zero-based index of the row's ``segment`` in ``labels``."""
    return (
        array_position(typed_literal(list(labels), "array<string>"), col("segment")) - 1
    ).cast("int")


def standardize_price(price_sql: str, mean: float, stddev: float) -> Column:
    """Return the z-score of a SQL price expression, or 0 if the standard deviation is 0."""
    return expr(f"({price_sql} - {mean!r}D) / {stddev!r}D" if stddev else "0D")
