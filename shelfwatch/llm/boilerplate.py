"""Line deduplication: lines that are spread over many sites are boilerplate and go.

Each task sketches the sites of its lines with HyperLogLog, and the sketches merge in the aggregation, so a
line that stands on every page costs one small row per task. Only lines whose estimate is too near the
threshold to be trusted have their sites counted exactly.

A syndicated article is spread over many sites too. It differs from boilerplate in that it stands nearly alone, and not
beside a text of the page's own. Such a *body* is kept in one of the texts that carry it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwatch.functions.arrays import let
from shelfwatch.llm.documents import (
    ROW_KEY,
    wrap_in_struct,
    join_line_edits,
    normalised_lines,
    row_key,
    drop_lines,
)
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.workspace import materialize

SKETCH_BITS = 10
# An estimate decides only if it lies this many standard errors, and one site, away from the threshold.
STANDARD_ERRORS = 6

# A document has a text of its own if this many of its words, and this percentage, are on lines that aren't widespread.
MIN_OWN_WORDS, MIN_OWN_PERCENT = 10, 20

_DOCUMENT_WINDOW = f"OVER (PARTITION BY {', '.join(ROW_KEY)}, site_hash)"


def find_boilerplate_lines(
    sightings: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """The ``line_hash`` values that ``sightings`` shows with at least ``min_sites`` values of ``site_hash``."""
    margin = 1 + min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits))
    spread = sightings.groupBy("line_hash").agg(estimate.alias("n_sites"))
    candidates = materialize(spread.filter(col("n_sites") >= min_sites - margin))
    certain = col("n_sites") > min_sites + margin
    confirmed = (
        size_aware_join(
            sightings,
            candidates.filter(~certain).select("line_hash"),
            ["line_hash"],
            "semi",
            "id_hash",
        )
        .groupBy("line_hash")
        .agg(count_distinct("site_hash").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return candidates.filter(certain).unionByName(confirmed).select("line_hash")


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line with a word. ``text_hash`` and ``n_words`` stand for all such lines of its document."""

    def describe(line: Column, number: Column) -> Column:
        n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        return struct(
            number.alias("line_no"),
            xxhash64(line).alias("line_hash"),
            n_words.alias("line_words"),
        )

    lines = transform(
        normalised_lines("text"),
        lambda line, number: when(line != "", describe(line, number)),
    )
    identity = "doc_id", *row_key("text"), xxhash64(site).alias("site_hash")
    whole = "xxhash64(lines.line_hash) AS text_hash, aggregate(lines.line_words, 0, (n, more) -> n + more) AS n_words"
    # Behind a generator, each text is normalised once and its totals are worked out once.
    return (
        docs.select(*identity, explode(array(array_compact(lines))).alias("lines"))
        .selectExpr("*", f"inline(array(struct({whole})))")
        .selectExpr("* EXCEPT (lines)", "inline(lines)")
    )


def _select_line_owners(shared: DataFrame) -> DataFrame:
    """For each ``line_hash`` of a body, the text that keeps it as ``holder``."""
    alone, beside = (
        f"count(DISTINCT IF({where}, site_hash, NULL))"
        for where in ("NOT has_own_text", "has_own_text")
    )
    bodies = (
        shared.groupBy("line_hash")
        .agg(expr(f"{alone} > {beside} AS is_body"))
        .filter("is_body")
    )
    return (
        size_aware_join(shared, bodies, ["line_hash"], "semi", "id_hash")
        .selectExpr("*", f"sum(line_words) {_DOCUMENT_WINDOW} AS body_words")
        .groupBy("line_hash")
        .agg(expr("min(struct(-body_words, doc_id, text_hash)).text_hash AS holder"))
    )


def _compute_line_edits(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """Per document, the numbers of its ``removed`` lines, and whether that leaves it ``depleted``."""
    sightings = materialize(_explode_lines(docs, site))
    shared = materialize(
        size_aware_join(
            sightings,
            find_boilerplate_lines(sightings, min_sites),
            ["line_hash"],
            "semi",
            "id_hash",
        )
        .distinct()
        .selectExpr("*", f"n_words - sum(line_words) {_DOCUMENT_WINDOW} AS n_own")
        .selectExpr(
            "*",
            f"n_own >= {MIN_OWN_WORDS} AND 100 * n_own >= {MIN_OWN_PERCENT}L * n_words AS has_own_text",
        )
    )
    return (
        size_aware_join(
            shared, _select_line_owners(shared), ["line_hash"], "left", "id_hash"
        )
        .filter("NOT holder <=> text_hash")
        .groupBy(*ROW_KEY, "site_hash", "n_words")
        .agg(
            expr("sort_array(collect_list(line_no)) AS removed"),
            expr("sum(line_words) AS n_lost"),
        )
        .selectExpr(
            *ROW_KEY, "removed", f"n_words - n_lost < {MIN_OWN_WORDS} AS depleted"
        )
        .distinct()
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    drop_depleted: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Every document without the lines that occur on ``min_sites`` or more sites, whatever their case or spacing.

    A line belongs to a body if more sites show it in a document without a text of its own than in one with. It stays
    in the document with the most words of bodies, of several the one with the lowest id. It also stays in that
    document's exact copies, which are left to near-duplicate removal. All of them still lose their boilerplate.

    Only ``text`` and ``n_chars`` change, and a text that loses every line becomes ''. No row goes, unless
    ``drop_depleted`` asks for those that are cut down to under ``MIN_OWN_WORDS``. ``count_as`` names a column for the
    number of lines removed. Null texts and lines without a word stay, a null site is one more site, and a null id is
    the lowest. Repeated rows and ids are treated like any others, texts of any length are read whole, and an empty
    table stays empty.
    """
    edited = join_line_edits(
        wrap_in_struct(docs, *row_key("text")),
        _compute_line_edits(docs, site, min_sites),
    )
    cleaned = drop_lines(col("doc"), col("removed"), "n_chars" in docs.columns)
    if count_as:
        cleaned = let(
            cleaned,
            lambda doc: doc.withField(
                count_as, coalesce(array_size("removed"), lit(0))
            ),
        )
    return (edited.filter("depleted IS NOT TRUE") if drop_depleted else edited).select(
        inline(array(cleaned))
    )
