"""Exact Jaccard similarity join on word sets, without an all-pairs comparison.

The join uses prefix filtering (Bayardo et al., 2007; Xiao et al., 2008): with every set sorted rarest
word first, two similar sets must share a word in their prefixes. Product titles have a small vocabulary,
so joining on single words would produce too many candidates. Prefixes extended by ``width - 1`` words must
share ``width`` words (Wang et al., 2012), so the join key is a signature of that many rare words.
"""

from fractions import Fraction
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwatch.operators.skew import (
    find_hot_keys,
    join_with_min_partitions,
    salt_count,
    salted_join,
)
from shelfwatch.sources.tables import compute_task_count
from shelfwatch.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Track frequencies for only this many words and treat the rest as rare. Any fixed order gives the same pairs.
MAX_COUNTED_WORDS = 200_000
# Size tasks by row count. With Spark's sizing by compressed bytes, memory per task would grow with the input.
WORDS_PER_TASK = 1_000_000
SIGNATURES_PER_TASK = 1_000_000
PAIRS_PER_TASK = 200_000

# Maximum set sizes for three-word and two-word signatures; the number of combinations grows quickly with set size.
_MAX_SIZE_FOR_TRIPLES = 34
_MAX_SIZE_FOR_DOUBLES = 100


def _sort_tokens_by_frequency(sets: DataFrame, n_tasks: int) -> DataFrame:
    """Hash each set's words into ``tokens``, sorted by ascending global frequency."""
    words = sets.selectExpr("set_id", "source", "explode(words) AS word").withColumn(
        "word", xxhash64("word")
    )
    top_word_counts = (
        words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(MAX_COUNTED_WORDS)
    )
    return (
        words.join(broadcast(top_word_counts), "word", "left")
        .repartition(n_tasks, "set_id")
        .groupBy("set_id", "source")
        .agg(
            expr(
                "sort_array(collect_list(struct(coalesce(count, 0), word))).word AS tokens"
            )
        )
        .selectExpr("*", "array_size(tokens) AS n")
    )


def _ceil_fraction_sql(size: str, fraction: Fraction) -> str:
    return f"int((({size}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _signature_width_sql(size: str, threshold: Fraction) -> str:
    max_width_sql = f"IF({size} <= {_MAX_SIZE_FOR_TRIPLES}, 3, IF({size} <= {_MAX_SIZE_FOR_DOUBLES}, 2, 1))"
    return f"least({max_width_sql}, {_ceil_fraction_sql(size, threshold)})"


def _generate_signatures(
    sorted_sets: DataFrame, widths_sql: str, min_overlap_ratio: Fraction
) -> DataFrame:
    """Emit a signature per combination of ``width`` prefix tokens, with the last token's position as ``ends``."""
    combinations_sql = f"""aggregate(
        sequence(1, width),
        array(named_struct('ends', 0, 'signature', 0L)),
        (shorter, step) -> flatten(transform(shorter, start -> transform(
            sequence(start.ends + 1, n - {_ceil_fraction_sql("n", min_overlap_ratio)} + step),
            at -> named_struct('ends', at, 'signature', xxhash64(start.signature, tokens[at - 1]))))))"""
    return sorted_sets.selectExpr("*", f"explode({widths_sql}) AS width").selectExpr(
        "set_id", "source", "n", "width", f"inline({combinations_sql})"
    )


def _generate_candidate_pairs(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``larger``, ``smaller``) pairs that may meet the threshold, using the larger set's signature width."""
    larger_sizes_sql = (
        f"sequence(n, int(n * {threshold.denominator} div {threshold.numerator}))"
    )
    larger_widths_sql = f"array_distinct(transform({larger_sizes_sql}, size -> {_signature_width_sql('size', threshold)}))"
    smaller = _generate_signatures(
        sorted_sets, larger_widths_sql, 2 * threshold / (1 + threshold)
    ).selectExpr(
        "signature",
        "source AS other_source",
        "set_id AS smaller",
        "n AS m",
        "ends AS smaller_ends",
    )
    larger = _generate_signatures(
        sorted_sets, f"array({_signature_width_sql('n', threshold)})", threshold
    ).withColumnRenamed("set_id", "larger")
    n_signatures = larger.select("n").union(smaller.select("m")).count()
    n_tasks = compute_task_count(
        sorted_sets.sparkSession, n_signatures, SIGNATURES_PER_TASK
    )
    # Salt hot signatures to handle skew: spread the larger sets across salts and replicate the smaller sets to each.
    hot_signatures = find_hot_keys(
        larger.select("signature").repartition(n_tasks, "signature"), ["signature"]
    )
    n_salts = salt_count(["signature"], hot_signatures)
    larger = larger.withColumn("salt", pmod(F.hash("larger"), n_salts))
    smaller = smaller.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    # The other source is part of the join key, so pairs from the same source are never generated.
    keys = ["signature", "salt"]
    signature_sources = (
        smaller.select(*keys, "other_source").repartition(n_tasks, *keys).distinct()
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would choose a broadcast join.
    larger_by_source = (
        larger.repartition(n_tasks, *keys)
        .join(signature_sources.hint("merge"), keys)
        .filter("source <> other_source")
    )
    return (
        join_with_min_partitions(
            larger_by_source, smaller, [*keys, "other_source"], n_tasks
        )
        .filter(
            f"(m < n OR m = n AND smaller < larger) AND m >= {_ceil_fraction_sql('n', threshold)}"
        )
        .filter(
            f"width + least(n - ends, m - smaller_ends) >= {_ceil_fraction_sql('m + n', threshold / (1 + threshold))}"
        )
        .select("larger", "smaller")
        .repartition(n_tasks, "larger", "smaller")
        .distinct()
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets from different sources whose Jaccard similarity is at least ``threshold``.

    ``sets`` must have a unique ``set_id``, a ``source`` and a non-empty array of distinct ``words``. Each pair
    is returned once, as ``larger`` and ``smaller`` with its ``similarity``.
    """
    spark = sets.sparkSession
    sets, metrics = materialize_with_metrics(
        sets, n_words="coalesce(sum(array_size(words)), 0)"
    )
    n_tasks = compute_task_count(spark, metrics["n_words"], WORDS_PER_TASK)
    sorted_sets = materialize(_sort_tokens_by_frequency(sets, n_tasks)).repartition(
        n_tasks, "set_id"
    )
    candidates, n_pairs = materialize_with_count(
        _generate_candidate_pairs(sorted_sets, threshold)
    )
    pairs = candidates
    n_tasks = max(n_tasks, compute_task_count(spark, n_pairs, PAIRS_PER_TASK))
    for side, other_side in permutations(("larger", "smaller")):
        words = sets.selectExpr(f"set_id AS {side}", f"words AS {side}_words")
        pairs = salted_join(
            pairs,
            words,
            [side],
            other_side,
            hot=find_hot_keys(candidates, [side]),
            n_tasks=n_tasks,
        )
    return (
        pairs.selectExpr(
            "*", "array_size(array_intersect(larger_words, smaller_words)) AS in_both"
        )
        .selectExpr(
            "*",
            "array_size(larger_words) + array_size(smaller_words) - in_both AS in_either",
        )
        .filter(
            f"in_both * {threshold.denominator} >= in_either * {threshold.numerator}"
        )
        .selectExpr("larger", "smaller", "in_both / in_either AS similarity")
    )
