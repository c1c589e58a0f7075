"""Benchmark decontamination using a prefix-filtered set similarity join, built on native Spark functions.

Each window of a benchmark item is a *probe*: a set of word shingles with their offsets. A passage that contains enough
of them must contain one of the probe's rarest shingles, its *prefix*. The corpus is therefore scanned twice: once to
count the benchmark's shingles, and once to find prefix matches. These candidates are joined to probes, filtered by
length and position, and verified word by word. Only the few words of context around a candidate are ever shuffled.
"""

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfwatch.functions.arrays import let_sql
from shelfwatch.functions.text import digest
from shelfwatch.llm.documents import ROW_KEY, wrap_in_struct, row_key
from shelfwatch.operators.skew import salted_join, size_aware_join
from shelfwatch.sources.workspace import materialize, materialize_with_metrics

# Java's regex engine matches an explicit character list five times faster than the equivalent ranges.
WORD = "[^{}]+".format(
    "".join(
        rf"\x{code:02X}"
        for code in range(128)
        if chr(code) not in digits + ascii_letters
    )
)
# The Bloom filter of target shingles has at most this many 64-bit words. Overfilling it only adds false positives.
SCREEN_WORDS, SCREEN_BITS_PER_SHINGLE = 2**20, 4
# The ellipsis counts as a word, so the text on either side of a removed span can't join up to form a new match.
CUT_MARK = "[…]"

_LOWERED = f"""IF(octet_length(text) = length(text), lower(text),
                  translate(text, '{ascii_uppercase}', '{ascii_lowercase}'))"""
_WORDS = f"regexp_extract_all(coalesce({_LOWERED}, ''), r'{WORD}', 0)"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a passage to part of a benchmark item.

    Items are split into sliding windows of ``window_words``. A shorter item, or any item if it is None, is one window.
    A passage of the same length must contain ``min_percent`` of the window's shingles, each within ``max_shift`` words
    of its original offset. The defaults require an exact word match; a lower percentage also finds near-duplicates.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    min_percent: int = 100
    max_shift: int = 0

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            1 if self.window_words is None else self.window_words,
        )
        if min(sizes) < 1 or not 0 < self.min_percent <= 100 or self.max_shift < 0:
            raise ValueError(
                "Windows and shingles need a word, the percentage is 1 to 100, and no shift is negative."
            )


def _build_item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item window, with ``item_id`` and ``words``. Identical windows share a ``probe`` hash."""
    window_size = f"least(size(words), {overlap.window_words or 'NULL'})"
    return (
        benchmark.selectExpr(
            "string(item_id) AS item_id", f"explode(array({_WORDS})) AS words"
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, size(words) - {window_size} + 1)) AS first"
        )
        .selectExpr("item_id", f"slice(words, first, {window_size}) AS words")
        .withColumn("probe", digest(array_join("words", " ")))
    )


def _with_shingles(rows: DataFrame, max_shingle_words: int) -> DataFrame:
    """Explode to one row per word, with its ``position`` and the ``shingle`` hash of ``shingle_words`` words from there."""
    next_words = (
        f"IF(shingle_words > {step}, get(words, position + {step}), NULL)"
        for step in range(1, max_shingle_words)
    )
    # Use an outer explode: for an inner one Spark adds a filter, which would tokenize each text again.
    exploded = rows.selectExpr("*", "posexplode_outer(words) AS (position, word)")
    hash_args = ", ".join(["shingle_words", "word", *next_words])
    return exploded.selectExpr("* EXCEPT (word)", f"xxhash64({hash_args}) AS shingle")


def _corpus_shingles(
    docs: DataFrame, sizes: list[int], target_shingles: DataFrame
) -> DataFrame:
    """Return all document shingles of the given sizes. ``marked`` flags the targets, plus a few false positives."""
    tokenized = docs.select(
        "doc_id", inline(array(struct(*row_key("text"), expr(f"{_WORDS} AS words"))))
    )
    shingles = _with_shingles(
        tokenized.withColumn("shingle_words", explode(lit(sizes))), max(sizes)
    )
    bucket = expr(f"shiftright(shingle, 32) & {SCREEN_WORDS - 1} AS cell")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {6 * n}) & 63))"
        for n in range(SCREEN_BITS_PER_SHINGLE)
    )
    bloom_filter = broadcast(
        target_shingles.groupBy(bucket).agg(expr(f"bit_or({bitmask}) AS filled"))
    )
    is_candidate = f"IF(filled IS NULL, false, (({bitmask}) & ~filled) = 0 AND position + shingle_words <= size(words))"
    return (
        shingles.select("*", bucket)
        .join(bloom_filter, "cell", "left")
        .withColumn("marked", expr(is_candidate))
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each probe's rarest shingles: one more than the number that a matching passage may be missing."""
    rarity_rank = "row_number() OVER (PARTITION BY probe ORDER BY count NULLS FIRST, shingle, position)"
    return (
        salted_join(shingles, frequencies, ["shingle"], "probe", "left")
        .withColumn("rarity", expr(rarity_rank))
        .filter("rarity <= n_shingles - n_needed + 1 AND count IS NOT NULL")
        .selectExpr(
            "shingle",
            "position AS offset",
            "probe",
            "words",
            "shingle_words",
            "n_shingles",
            "n_needed",
        )
    )


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, max_shift: int
) -> DataFrame:
    """Return the passages that match a ``probe``, from ``start`` (inclusive) to ``end`` (exclusive)."""

    def offset_range_sql(offset: str) -> str:
        return f"sequence(greatest({offset} - {max_shift}, 0), least({offset} + {max_shift}, n_shingles - 1))"

    has_shingle = f"""exists({offset_range_sql("own")}, other ->
        slice(passage, other + 1, shingle_words) = slice(words, own + 1, shingle_words))"""
    return (
        salted_join(candidates, prefixes, ["shingle"], "sighting")
        .selectExpr("*", f"explode({offset_range_sql('offset')}) AS shifted")
        .selectExpr(
            "*",
            "position - shifted AS start",
            "position - shifted + size(words) AS end",
        )
        .filter("start >= 0 AND end <= n_words")
        .selectExpr(
            "*",
            "explode(array(slice(context, start - context_start + 1, size(words)))) AS passage",
        )
        .filter(
            f"passage = words OR size(filter(sequence(0, n_shingles - 1), own -> {has_shingle})) >= n_needed"
        )
        .select(*ROW_KEY, "start", "end", "probe")
    )


def _find_matching_passages(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: every document with its ``n_words``, and the verified passages."""
    probes, metrics = materialize_with_metrics(
        windows.select("probe", "words")
        .distinct()
        .selectExpr(
            "*", f"least(size(words), {overlap.shingle_words}) AS shingle_words"
        )
        .selectExpr("*", "size(words) - shingle_words + 1 AS n_shingles")
        .selectExpr(
            "*", f"(n_shingles * {overlap.min_percent}L + 99) div 100 AS n_needed"
        ),
        sizes="collect_set(shingle_words)",
        widest="coalesce(max(size(words)), 1)",
    )
    sizes = sorted(metrics["sizes"]) or [1]
    max_window_words = metrics["widest"]
    shingles = _with_shingles(probes, max(sizes)).filter("position < n_shingles")
    frequencies = (
        _corpus_shingles(docs, sizes, shingles)
        .filter("marked")
        .groupBy("shingle")
        .count()
    )
    prefixes = materialize(_select_prefix_shingles(shingles, frequencies))
    scanned = materialize(
        _corpus_shingles(docs, sizes, prefixes)
        .selectExpr(
            "*",
            f"coalesce(position, 0) = 0 AND shingle_words = {sizes[0]} AS opens_text",
        )
        .filter("marked OR opens_text")
        .selectExpr(
            "*",
            "size(words) AS n_words",
            f"greatest(position - {max_window_words}, 0) AS context_start",
        )
        .selectExpr(
            "*",
            f"IF(marked, slice(words, context_start + 1, {2 * max_window_words}), NULL) AS context",
        )
        .drop("words", "shingle_words", "cell", "filled")
    )
    candidates = scanned.filter("marked").withColumn(
        "sighting", xxhash64(*ROW_KEY, "position")
    )
    passages = materialize(_verify_candidates(candidates, prefixes, overlap.max_shift))
    return scanned.filter("opens_text").select("doc_id", *ROW_KEY, "n_words"), passages


def _merge_spans(passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into ``spans``."""
    window_spec = f"PARTITION BY {', '.join(ROW_KEY)} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        passages.groupBy(*ROW_KEY, "start")
        .agg(expr("max(end) AS end"))
        .selectExpr(
            "*", f"start > max(end) OVER ({window_spec} 1 PRECEDING) AS follows_gap"
        )
        .selectExpr(
            "*", f"count_if(follows_gap) OVER ({window_spec} CURRENT ROW) AS span_no"
        )
        .groupBy(*ROW_KEY, "span_no")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .groupBy(*ROW_KEY)
        .agg(
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
            expr("sum(end - start) AS n_hit"),
        )
    )


def _match_items_to_documents(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per document, ``item_id`` and distinct window of that item found in the document."""
    doc_probes = (
        passages.select(*ROW_KEY, "probe")
        .distinct()
        .withColumn("document", xxhash64(*ROW_KEY))
    )
    return salted_join(
        doc_probes, windows.select("probe", "item_id").distinct(), ["probe"], "document"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. ``spans`` are the zero-based,
    end-exclusive ranges of word indices that match benchmark windows, and ``n_hit`` is the number of words they cover.
    ``item_ids`` lists the distinct ids of the matched items as sorted strings.

    Null or wordless text yields no matches for a document and no windows for an item. An item with a null id can match
    but isn't listed, and items that share an id are listed once. Texts are never truncated. Duplicate rows and rows with
    null or duplicate ids each get an output row, and other columns are ignored. An empty benchmark matches nothing,
    and an empty corpus returns no rows.
    """
    windows = materialize(_build_item_windows(benchmark, overlap))
    doc_lengths, passages = _find_matching_passages(docs, windows, overlap)
    item_matches = _match_items_to_documents(passages, windows)
    items_by_doc = item_matches.groupBy(*ROW_KEY).agg(
        expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    return doc_lengths.join(
        _merge_spans(passages).join(items_by_doc, ROW_KEY), ROW_KEY, "left"
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents in which :func:`find_contamination` finds no match, with all columns unchanged."""
    _, passages = _find_matching_passages(
        docs, _build_item_windows(benchmark, overlap), overlap
    )
    contaminated_keys = passages.select(*ROW_KEY).distinct()
    return size_aware_join(
        wrap_in_struct(docs, *row_key("text")), contaminated_keys, ROW_KEY, "anti"
    ).select("doc.*")


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    mark: str = CUT_MARK,
) -> DataFrame:
    """Return all documents, replacing each span found by :func:`find_contamination` with ``mark``.

    This avoids dropping a long document over one quoted question. Each replacement runs from the start of the span's
    first word to the end of its last word, and all other characters are preserved. Clean texts, null texts and other
    columns are unchanged, except that ``n_chars``, if present, is recomputed for edited texts. Duplicate rows all get
    the same edits.
    """
    _, passages = _find_matching_passages(
        docs, _build_item_windows(benchmark, overlap), overlap
    )
    separators_and_words = f"""flatten(zip_with(
        split(doc.text, r'{WORD}'), regexp_extract_all(doc.text, r'{WORD}', 0), (gap, word) -> array(gap, word)))"""
    clean_segments = """zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, int(size(pieces) div 2 - 1)),
        (start, end) -> array_join(slice(pieces, 2 * start + 1, 2 * (end - start) + 1), ''))"""
    rows = wrap_in_struct(docs, *row_key("text"))
    with_spans = size_aware_join(
        rows, _merge_spans(passages), ROW_KEY, "left", entries="1 + size(spans) div 4"
    )
    redacted_text = array_join(
        expr(let_sql("pieces", separators_and_words, clean_segments)), mark
    )
    redacted = with_spans.select(
        "doc",
        explode(array(when(col("spans").isNotNull(), redacted_text))).alias("text"),
    )
    edited_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        edited_doc = edited_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(
        when(col("text").isNull(), col("doc")).otherwise(edited_doc).alias("doc")
    ).select("doc.*")


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report contamination per benchmark item, to show which items can't fairly evaluate a model of this corpus.

    Uses the same matching as :func:`find_contamination`. Returns one row per ``item_id``, cast to string, with its
    number of distinct windows (``n_windows``), how many occur in the corpus (``n_found``), and how many documents
    contain any (``n_documents``). Items that share an id count as one, as do all items with a null id. A null or
    wordless item has zero counts. Documents with the same id and text count once.
    """
    windows = materialize(_build_item_windows(benchmark, overlap))
    _, passages = _find_matching_passages(docs, windows, overlap)
    item_probes = windows.select("probe", "item_id").distinct()
    rows_by_metric = {
        "n_windows": item_probes,
        "n_found": salted_join(
            item_probes,
            passages.select("probe").distinct(),
            ["probe"],
            "item_id",
            "semi",
        ),
        "n_documents": _match_items_to_documents(passages, windows)
        .select("item_id", *ROW_KEY)
        .distinct(),
    }
    rows = benchmark.selectExpr("string(item_id) AS item_id", "'' AS counts_for")
    for name, metric_rows in rows_by_metric.items():
        rows = rows.union(metric_rows.select("item_id", lit(name)))
    return rows.groupBy("item_id").agg(
        *(count_if(col("counts_for") == name).alias(name) for name in rows_by_metric)
    )
