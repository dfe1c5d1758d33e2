"""Seeded, exact-size holdout splits and folds that are reproducible across jobs.

Within each class, rows are ordered by the MD5 digest of ``<seed>:<key>``. The test rows come first,
then the validation rows, then the training rows fold by fold. Ranking rows would sort a whole class
in one task, so the range boundaries are found by counting digest prefixes instead. Each row is then
assigned by comparing its digest with constants, which needs no shuffle and is independent of row
order and storage layout. Keys must be unique and non-null.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from classmill.frames import collect_bounded
from classmill.functions.sql import literal, quoted
from classmill.operators.grouping import aggregate
from classmill.sources.storage import materialize

SPLIT = "data_split"
FOLD = "fold"

# Each pass splits a digest prefix into 256 buckets, until few enough rows remain to collect.
DIGITS_PER_PASS = 2
MAX_FETCHED_DIGESTS = 30_000
MAX_PREFIX_COUNTS = 2_000_000
_DIGEST_LENGTH = 32

_PrefixCounts = dict[int, list[tuple[str, int]]]


@dataclass(frozen=True)
class SplitRule:
    test_size: float = 0.2
    validation_size: float = 0.0
    folds: int = 0
    seed: int = 42
    stratify: bool = True

    def __post_init__(self):
        if self.test_size <= 0 or not 0 <= self.validation_size < 1 - self.test_size:
            raise ValueError("the test and validation sizes leave a side empty")
        if self.folds < 0 or self.folds == 1:
            raise ValueError("folds must be at least 2, or 0 for none")


@dataclass(frozen=True)
class SplitResult:
    """Rows with ``data_split`` and ``fold`` (training rows only), plus each split's row count."""

    rows: DataFrame
    sizes: Mapping[str, int]
    folds: int

    def side(self, name: str) -> DataFrame:
        return self.rows.filter(f"{SPLIT} = {literal(name)}")

    @property
    def train(self) -> DataFrame:
        return self.side("train")

    @property
    def test(self) -> DataFrame:
        return self.side("test")


class _SplitRange(NamedTuple):
    """Consecutive rows of a class, in digest order, that share a split and a fold."""

    stratum: int
    start: int
    size: int
    side: str
    fold: int | None


class _PrefixPosition(NamedTuple):
    """A target row's position: its rank among the ``rows`` digests that start with ``prefix``."""

    prefix: str
    rank: int
    rows: int


def digest(key: str, seed: int) -> str:
    return f"md5(concat('{seed:d}:', string({quoted(key)})))"


def split_rows(
    rows: DataFrame, key: str, label: str | None = None, rule: SplitRule = SplitRule()
) -> SplitResult:
    """Split rows exactly: a holdout fraction s gets ceil(n * s) rows, stratified by class."""
    stratum = f"bigint({quoted(label)})" if label and rule.stratify else "0L"
    hashed = rows.drop(SPLIT, FOLD).selectExpr(
        "*", f"{stratum} AS _stratum", f"{digest(key, rule.seed)} AS _digest"
    )
    digests = hashed.selectExpr("_stratum", "_digest")
    counts = _count_prefixes(digests, DIGITS_PER_PASS)
    ranges = _build_ranges(
        {s: sum(n for _, n in counts[s]) for s in sorted(counts)}, rule
    )
    boundaries = _find_range_boundaries(digests, counts, [r for r in ranges if r.start])

    def build_case_sql(field: str) -> str:
        branches = [
            f"WHEN _stratum = {r.stratum} AND _digest >= '{boundaries.get(r, '')}' "
            f"THEN {literal(getattr(r, field))}"
            for r in _merged(ranges, field)
        ]
        return f"CASE {' '.join(reversed(branches))} END"

    assigned = hashed.selectExpr(
        "*",
        f"{build_case_sql('side')} AS {SPLIT}",
        f"int({build_case_sql('fold')}) AS {FOLD}",
    ).drop("_stratum", "_digest")
    split_names = ("train", "validation", "test")
    sizes = {
        split: sum(r.size for r in ranges if r.side == split) for split in split_names
    }
    return SplitResult(assigned, sizes, rule.folds)


def split_stable(rows: DataFrame, key: str, rule: SplitRule = SplitRule()) -> DataFrame:
    """Hold out about ``rule.test_size`` of the rows, based only on each row's key and the seed.

    Sizes are approximate, but existing rows keep their split when the table grows.
    """
    threshold = f"{int(rule.test_size * 16**12):012x}"
    split_expr = f"IF({digest(key, rule.seed)} < '{threshold}', 'test', 'train')"
    return rows.drop(SPLIT).selectExpr("*", f"{split_expr} AS {SPLIT}")


def allocate_by_class(sizes: Mapping[int, int], fraction: float) -> dict[int, int]:
    """Allocate ceil(n * fraction) rows to classes by largest remainder; ties go to lower codes."""
    total = sum(sizes.values())
    target_count = math.ceil(total * Fraction(str(fraction)))
    quotas = {code: size * target_count // total for code, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda code: (-(sizes[code] * target_count % total), code)
    )
    for code in by_remainder[: target_count - sum(quotas.values())]:
        quotas[code] += 1
    return quotas


def _build_ranges(sizes: dict[int, int], rule: SplitRule) -> list[_SplitRange]:
    test = allocate_by_class(sizes, rule.test_size)
    validation = allocate_by_class(sizes, rule.validation_size)
    ranges, n_train = [], 0
    for stratum, size in sizes.items():
        n_holdout = min(size, test[stratum] + validation[stratum])
        specs = [
            (test[stratum], "test", None),
            (n_holdout - test[stratum], "validation", None),
        ]
        if rule.folds:
            # Continue the round-robin from the previous class so total fold sizes stay balanced.
            fold_size, remainder = divmod(size - n_holdout, rule.folds)
            for fold in range(rule.folds):
                specs.append(
                    (
                        fold_size + ((fold - n_train) % rule.folds < remainder),
                        "train",
                        fold,
                    )
                )
        else:
            specs.append((size - n_holdout, "train", None))
        n_train += size - n_holdout
        starts = accumulate((spec[0] for spec in specs), initial=0)
        ranges += [
            _SplitRange(stratum, start, *spec)
            for start, spec in zip(starts, specs)
            if spec[0]
        ]

    min_split_size = min(n_train, sum(test.values()))
    if not min_split_size:
        raise ValueError(f"splitting {sum(sizes.values())} rows leaves a side empty")
    if 1 in sizes.values():
        raise ValueError("a class of one row cannot be on both sides")
    if min_split_size < len(sizes):
        raise ValueError("a side would have fewer rows than there are classes")
    if n_train < rule.folds:
        raise ValueError("there are fewer training rows than folds")
    return ranges


def _merged(ranges: list[_SplitRange], field: str) -> list[_SplitRange]:
    """Return the ranges that start a new class or change the value of ``field``."""
    values = [(r.stratum, getattr(r, field)) for r in ranges]
    return [
        r
        for r, current, prev in zip(ranges, values, [None, *values])
        if current != prev
    ]


def _count_prefixes(digests: DataFrame, length: int) -> _PrefixCounts:
    prefixes = digests.selectExpr("_stratum", f"left(_digest, {length}) AS _prefix")
    totals = aggregate(prefixes, ["_stratum", "_prefix"], "count(*)")
    counts = defaultdict(list)
    for stratum, prefix, n in collect_bounded(
        totals, MAX_PREFIX_COUNTS, "class and prefix pairs"
    ):
        if stratum is None or prefix is None:
            raise ValueError("a row without a key or label cannot be split")
        counts[stratum].append((prefix, n))
    return {stratum: sorted(pairs) for stratum, pairs in counts.items()}


def _refine_position(
    place: _PrefixPosition, counts: list[tuple[str, int]]
) -> _PrefixPosition:
    children = [(prefix, n) for prefix, n in counts if prefix.startswith(place.prefix)]
    offsets = list(accumulate((n for _, n in children), initial=0))
    index = bisect_right(offsets, place.rank) - 1
    prefix, n = children[index]
    return _PrefixPosition(prefix, place.rank - offsets[index], n)


def _find_range_boundaries(
    digests: DataFrame, counts: _PrefixCounts, ranges: list[_SplitRange]
) -> dict[_SplitRange, str]:
    """Return each range's inclusive lower bound, a digest prefix that excludes earlier ranges."""
    positions = {
        r: _refine_position(_PrefixPosition("", r.start, 0), counts[r.stratum])
        for r in ranges
    }
    length = DIGITS_PER_PASS
    while length < _DIGEST_LENGTH and (
        unresolved := [r for r in ranges if positions[r].rank]
    ):
        sizes = {
            f"{r.stratum}:{positions[r].prefix}": positions[r].rows for r in unresolved
        }
        bucket_keys = ", ".join(map(literal, sizes))
        digests = digests.filter(
            f"concat(_stratum, ':', left(_digest, {length})) IN ({bucket_keys})"
        )
        if sum(sizes.values()) <= MAX_FETCHED_DIGESTS:
            length = _DIGEST_LENGTH
        else:
            # Later passes read only these rows, so the source is scanned twice regardless of size.
            digests = materialize(digests, "split")
            length += DIGITS_PER_PASS
        counts = _count_prefixes(digests, length)
        positions |= {
            r: _refine_position(positions[r], counts[r.stratum]) for r in unresolved
        }
    return {r: position.prefix for r, position in positions.items()}
