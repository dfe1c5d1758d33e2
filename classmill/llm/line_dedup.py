"""Removing runs of lines that occurred earlier in the corpus, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, size, struct, xxhash64

from classmill.llm.documents import (
    DOC_ORDER,
    ColumnPassthrough,
    indices,
    evaluate_once,
    sliding_windows,
)

_LINES_SQL = r"split(text, '\n')"
_TRIM_TEMPLATE = r"btrim({}, ' \t\r')"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Cut each line that lies in a window of consecutive lines that occurred before.

    Windows overlap, and "before" means in an earlier document or higher up in the same one. Lines
    are compared without the spaces, tabs and carriage returns around them. Blank lines belong to no
    window and always stay. A null text, or one of too few lines for a window, comes back as it is;
    a whole copy comes back blank. Replaces ``text``, and appends ``n_lines`` (those that were not
    blank) and ``n_lines_removed``. The package's rules cover repeated rows and other odd input.

    Only the first occurrence of each window is reported back to its document, and every other
    window is thereby a repeat. So a window that most documents share is reduced before the shuffle,
    and nothing is ever joined on it.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    carrier = ColumnPassthrough(docs)
    rows = carrier.keyed()
    windows = indices(f"size(filled) - {window_lines - 1}")
    filled = f"filter({indices('size(lines)')}, i -> {_TRIM_TEMPLATE.format('lines[i]')} != '')"
    removed = f"""array_distinct(flatten(transform(
        array_except({windows}, coalesce(firsts, array())),
        start -> slice(filled, start + 1, {window_lines}))))"""
    # Texts stream past a hash table of the window numbers; a merge join would hold them to sort.
    firsts = _find_first_occurrences(rows, window_lines).hint("shuffle_hash")
    cut = (
        rows.join(firsts, "doc_key", "left")
        .withColumn("lines", expr(evaluate_once(f"coalesce({_LINES_SQL}, array())")))
        .withColumn("filled", expr(evaluate_once(filled)))
        .withColumn("removed", expr(evaluate_once(removed)))
    )
    kept = f"transform(array_except({indices('size(lines)')}, removed), i -> lines[i])"
    results = {
        "text": expr(rf"if(size(removed) = 0, text, array_join({kept}, '\n'))"),
        "n_lines": size("filled").cast("long"),
        "n_lines_removed": size("removed").cast("long"),
    }
    return carrier.restore(cut.withColumns(results), "n_lines", "n_lines_removed")


def _find_first_occurrences(rows: DataFrame, window_lines: int) -> DataFrame:
    """Per document, the numbers of the windows that occur there for the first time."""
    filled = f"array_remove(transform({_LINES_SQL}, line -> {_TRIM_TEMPLATE.format('line')}), '')"
    windows = rows.selectExpr(
        "doc_key", f"{DOC_ORDER} AS place", f"{filled} AS lines"
    ).selectExpr(
        "doc_key",
        "place",
        f"posexplode({sliding_windows('lines', window_lines)}) AS (start, lines)",
    )
    # Two hashes, as 64 bits would not tell a trillion windows apart.
    return (
        windows.groupBy(xxhash64("lines"), xxhash64(lit(1), "lines"))
        .agg(F.min(struct("place", "doc_key", "start")).alias("earliest"))
        .groupBy("earliest.doc_key")
        .agg(collect_list("earliest.start").alias("firsts"))
    )
