"""Detect credentials in text using known patterns and sliding-window entropy."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from classmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    to_struct_array,
    find_true_runs,
)
from classmill.llm.batches import text_udf
from classmill.llm.documents import with_struct_fields
from classmill.llm.words import code_point_offsets, utf8_bytes

Finding = tuple[int, int, int]

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
# Entropy is summed in fixed point, in units of this many bits, so rounding error cannot accumulate.
_ENTROPY_RESOLUTION = 2.0**-32


@dataclass(frozen=True)
class SecretPattern:
    """Regex detector that reports matches whose last group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int

    def find(self, texts: pa.Array) -> Iterator[Finding]:
        """Yield (row, start, end) for the leftmost non-overlapping matches."""
        pattern = re.compile(self.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(match[pattern.groups]) >= self.min_length:
                    yield row, *match.span()


@dataclass(frozen=True)
class CharacterClass:
    """Detector for runs of ASCII ``characters`` where any ``window`` has entropy >= ``min_bits``."""

    kind: str
    characters: str
    window: int
    min_bits: float

    def find(
        self, texts: pa.Array, allow_patterns: Sequence[re.Pattern]
    ) -> Iterator[Finding]:
        """Yield (row, start, end) for the high-entropy runs that are not on the allow list."""
        data, bounds = utf8_bytes(texts)
        in_class = np.isin(np.arange(256), list(self.characters.encode("ascii")))
        runs = np.array(find_true_runs(in_class[data], bounds))
        runs = runs[:, runs[1] - runs[0] >= self.window]
        lengths = runs[1] - runs[0]
        entropy = window_entropy(data[concat_ranges(runs[0], lengths)], self.window)
        n_windows = lengths - self.window + 1
        in_run_entropy = entropy[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
        ]
        runs = runs[
            :,
            reduce_rows(np.maximum, in_run_entropy, lengths_to_offsets(n_windows))
            >= self.min_bits,
        ]
        rows = np.searchsorted(bounds, runs[0], side="right") - 1
        doc_offsets, starts, ends = code_point_offsets(
            data, np.vstack([bounds[rows], runs])
        )
        for (byte_start, byte_end), *finding in zip(
            runs.T, rows, starts - doc_offsets, ends - doc_offsets
        ):
            candidate = data[byte_start:byte_end].tobytes().decode()
            if not any(pattern.fullmatch(candidate) for pattern in allow_patterns):
                yield tuple(finding)


# An assignment to a credential-like name, an AWS access key ID, and a long hex string.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", min_length=24),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, min_bits=3.4
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# High-entropy strings that are not secrets.
ALLOW_LIST = (
    r"[0-9]+",  # numbers
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-])++[0-9]{0,4}",  # words and identifiers
    r"(?:(?:[A-Z]?[a-z]*+[0-9]{0,4}|[A-Z]++|[0-9]++)(?:[/_+-]|$))++",  # paths and slugs
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # package integrity hashes
    r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",  # placeholders and alphabets
)


def find_secrets(
    docs: DataFrame,
    *,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Append ``secrets``, the spans of likely credentials in each text. Requires no shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
    start, then by detector order, and spans of different kinds may overlap. A high-entropy run is
    reported in full unless it fully matches an ``allow_list`` pattern; matches of ``shapes`` are
    never suppressed. A null or empty text has no spans. Each row is scanned independently,
    regardless of its id.
    """
    kinds = [detector.kind for detector in (*shapes, *classes)]
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def scan(texts: pa.Array) -> pa.Array:
        findings_by_kind = [detector.find(texts) for detector in shapes]
        findings_by_kind += [
            detector.find(texts, allow_patterns) for detector in classes
        ]
        sorted_findings = sorted(
            (row, start, kind_index, end)
            for kind_index, findings in enumerate(findings_by_kind)
            for row, start, end in findings
        )
        spans = [[] for _ in range(len(texts))]
        for row, start, kind_index, end in sorted_findings:
            spans[row].append((kinds[kind_index], start, end))
        return to_struct_array(secrets=pa.array(spans, pa.list_(_SPAN_TYPE)))

    result_schema = "secrets array<struct<kind string, start long, end long>>"
    return with_struct_fields(docs, text_udf(scan, result_schema)("text"))


def window_entropy(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Shannon entropy, in bits per symbol, of each sliding window of ``width`` symbols.

    Entropy is derived from the sum of c * log(c) over a window's symbol counts c. Each step changes
    only the counts of the incoming and outgoing symbols, so the sum is updated incrementally, at a
    cost independent of the width.
    """
    size = len(symbols)
    if size < width:
        return np.zeros(0)
    keys = symbols.astype(np.int64) * (size + width) + np.arange(size)
    sorted_keys = np.sort(keys)
    rank = np.searchsorted(sorted_keys, keys)
    count_before_entry = rank - np.searchsorted(sorted_keys, keys - width + 1)
    count_after_exit = np.searchsorted(sorted_keys, keys + width) - rank - 1

    counts = np.arange(width + 1)
    terms = np.rint(
        counts * np.log2(np.maximum(counts, 1)) / _ENTROPY_RESOLUTION
    ).astype(np.int64)
    increments = np.diff(terms)
    deltas = increments[count_before_entry]
    deltas[width:] -= increments[count_after_exit[:-width]]
    return np.log2(width) - np.cumsum(deltas)[width - 1 :] * _ENTROPY_RESOLUTION / width
