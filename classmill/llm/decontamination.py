"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
matches ``needed`` of its ``n`` shingles must match at least one of any ``n - needed + 1`` of them.
Only that many shingles, the rarest in the corpus, are therefore joined to the documents, and the
candidate spans are then verified word by word. Hashes are used only for candidate generation.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_set,
    count_distinct,
    sort_array,
)

from classmill.functions.sql import literal
from classmill.llm.documents import ColumnPassthrough, indices, sliding_windows
from classmill.sources.storage import Materializer, materialize, scratch_tables

# Maximum number of distinct benchmark shingle hashes (eight bytes each) to broadcast. Above this
# threshold, the join shuffles the corpus shingles instead.
BROADCAST_SHINGLES = 4_000_000

# Every non-alphanumeric ASCII character is a word separator. Java's regex engine matches an
# explicit list of them much faster than character ranges.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_WORD_PATTERN = literal(
    "[^" + "".join(rf"\x{ord(character):02X}" for character in _SEPARATORS) + "]+"
)
_TRANSLATE_FROM = literal(string.ascii_uppercase + _SEPARATORS)
_TRANSLATE_TO = literal(string.ascii_lowercase + " " * len(_SEPARATORS))
_WORDS_SQL = (
    f"array_remove(split(translate(text, {_TRANSLATE_FROM}, {_TRANSLATE_TO}), ' '), '')"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    ``items`` holds the benchmark's ``item_id`` and ``text``. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. It matches where at least a
    ``containment`` fraction of its shingles appear at the same relative offsets; 1 requires an
    exact match. ASCII case and punctuation are ignored.

    Appends ``n_words``, ``n_hit``, ``hit_words`` (zero-based indices), ``item_ids`` (ascending)
    and ``contaminated``. Items without words match nothing. Rows sharing an ``item_id`` belong to
    the same item. Items with a null ID still flag words but are omitted from ``item_ids``. See the
    package docstring for null text, duplicate rows and other edge cases.
    """
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "a shingle must fit in a window, and containment lie in (0, 1]"
        )
    passthrough = ColumnPassthrough(docs)
    rows = passthrough.keyed()
    with scratch_tables(docs.sparkSession, "decontamination") as materializer:
        item_windows = materializer(
            _build_benchmark_windows(items, window_words, shingle_words, containment)
        )
        windows = materializer(item_windows.drop("item_id").dropDuplicates(["window"]))
        candidates = _candidates(rows, materializer(_shingles(windows)), materializer)
        matches = materializer(_verify_candidates(rows, candidates, windows))
        hits = materialize(_aggregate_hits(matches, item_windows), "contamination")
    with_counts = rows.selectExpr(
        "*", f"bigint(coalesce(regexp_count(text, {_WORD_PATTERN}), 0)) AS n_words"
    )
    result_df = (
        with_counts.join(hits, "doc_key", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
        .selectExpr(
            "*",
            "bigint(size(hit_words)) AS n_hit",
            "size(hit_words) > 0 AS contaminated",
        )
    )
    return passthrough.restore(
        result_df, "n_words", "n_hit", "hit_words", "item_ids", "contaminated"
    )


def _build_benchmark_windows(
    items: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    n_windows = f"greatest(size(words) - {window_words - 1}, 1)"
    windows_sql = (
        f"transform({indices(n_windows)}, i -> slice(words, i + 1, {window_words}))"
    )
    return (
        items.selectExpr("item_id", f"{_WORDS_SQL} AS words")
        .filter("size(words) > 0")
        .selectExpr("item_id", f"explode({windows_sql}) AS words")
        .selectExpr(
            "*",
            "unhex(md5(array_join(words, ' '))) AS window",
            "size(words) AS length",
            f"least(size(words), {shingle_words}) AS width",
        )
        .selectExpr("*", "length - width + 1 AS n_shingles")
        .selectExpr(
            "*", f"ceil(round({literal(float(containment))} * n_shingles, 9)) AS needed"
        )
    )


def _shingles(windows: DataFrame) -> DataFrame:
    hashes_sql = (
        f"transform({indices('n_shingles')}, i -> xxhash64(slice(words, i + 1, width)))"
    )
    return windows.selectExpr(
        "window",
        "length",
        "width",
        "n_shingles - needed + 1 AS prefix_length",
        f"posexplode({hashes_sql}) AS (offset, shingle)",
    )


def _build_postings(
    rows: DataFrame, shingles: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the document and position of every benchmark shingle occurrence in the corpus."""
    widths, n_hashes = shingles.agg(
        collect_set("width"), count_distinct("shingle")
    ).first()
    item_hashes = materializer(shingles.select("shingle").distinct())
    tokenized = rows.selectExpr("doc_key", f"{_WORDS_SQL} AS words")
    # There is more than one width only if some item is shorter than a shingle.
    postings_by_width = (
        tokenized.selectExpr(
            "doc_key",
            "size(words) AS n_words",
            f"posexplode({sliding_windows('words', width)}) AS (position, run)",
        ).selectExpr("doc_key", "n_words", "position", "xxhash64(run) AS shingle")
        for width in widths or [1]
    )
    postings = reduce(DataFrame.unionByName, postings_by_width)
    can_broadcast = n_hashes <= BROADCAST_SHINGLES
    return postings.join(
        broadcast(item_hashes) if can_broadcast else item_hashes, "shingle", "left_semi"
    )


def _candidates(
    rows: DataFrame, shingles: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return candidate spans where a prefix shingle matches and the window fits in the document."""
    postings = materializer(_build_postings(rows, shingles, materializer))
    rarity_rank_sql = (
        "row_number() OVER (PARTITION BY window ORDER BY count NULLS FIRST, offset)"
    )
    prefixes = (
        shingles.join(postings.groupBy("shingle").count(), "shingle", "left")
        .selectExpr("*", f"{rarity_rank_sql} AS rarity")
        .filter("rarity <= prefix_length AND count > 0")
    )
    return (
        postings.join(prefixes, "shingle")
        .filter(
            "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
        )
        .selectExpr(
            "doc_key", "struct(window, position - offset AS start, length) AS place"
        )
    )


def _verify_candidates(
    rows: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    spans_by_doc = candidates.groupBy("doc_key").agg(
        collect_set("place").alias("places")
    )
    passages_sql = """transform(places, place ->
        struct(place.window, place.start, slice(words, place.start + 1, place.length)))"""
    match_count_sql = f"""size(filter({indices("n_shingles")},
        i -> slice(passage, i + 1, width) = slice(words, i + 1, width)))"""
    # Explode a single-element array so Spark does not re-tokenize the text for each candidate.
    return (
        rows.join(spans_by_doc, "doc_key")
        .selectExpr("doc_key", "places", f"explode(array({_WORDS_SQL})) AS words")
        .selectExpr("doc_key", f"inline({passages_sql}) AS (window, start, passage)")
        .join(windows, "window")
        .filter(f"{match_count_sql} >= needed")
        .select("doc_key", "window", "start", "length")
    )


def _aggregate_hits(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    word_indices_sql = "explode(sequence(start, start + length - 1)) AS word"
    hit_words = matches.selectExpr("doc_key", word_indices_sql)
    hit_items = (
        matches.select("doc_key", "window").distinct().join(item_windows, "window")
    )
    return (
        hit_words.unionByName(
            hit_items.select("doc_key", "item_id"), allowMissingColumns=True
        )
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set("word")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
