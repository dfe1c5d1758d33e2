"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join".

1. Deduplicate documents by shingle set. Each set has a MinHash signature, and two signatures match
   at each position with probability equal to the similarity of their sets.
2. Bucket the sets by *path*, a sequence of tokens shared by every set in the bucket. Split large
   buckets on a few more tokens, sampled by a hash of the path, until they are small or their sets
   are too similar for splitting to help. All runs needed for the target recall execute together.
3. Compare the signatures in each final bucket by brute force, using a relaxed threshold.
4. Verify each connected component of candidates against the actual shingles. This rules out false
   positives, and shingles are only shuffled for texts that have a candidate match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from classmill.llm import group_links
from classmill.llm.arrays import reduce_rows, mix64, to_list_array
from classmill.llm.batches import map_text_chunks
from classmill.llm.components import connected_components
from classmill.llm.documents import DOC_KEY, DOC_ORDER, ColumnPassthrough
from classmill.llm.group_links import AGREEMENT, JACCARD, link_similar_members
from classmill.llm.words import SHINGLE_WORDS, TokenizedTexts
from classmill.operators.grouping import aggregate
from classmill.sources.storage import Materializer, materialize, scratch_tables

SIGNATURE_TOKENS = 128

# Map each token to +1 or -1 by its lowest bit. Different tokens cancel out on average, so a
# bucket's squared mean sign at a position estimates the fraction of its pairs that match there.
_SQUARED_SIGNS = [
    f"pow(2 * sum(tokens[{position}] & 1) / count(*) - 1, 2)" for position in range(64)
]
_MEAN_SIMILARITY = f"({' + '.join(_SQUARED_SIGNS)}) / {len(_SQUARED_SIGNS)}"


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. A text shorter than the shingle size counts as one shingle. Null
    texts and texts with no words match each other and nothing else. Repeated rows count as
    duplicates.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self):
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must lie in [0.2, 1] and the recall in (0, 1)"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

        ``class_id`` is the lowest id in the document's cluster (connected component). ``n_links``
        is the number of other rows that the document is directly similar to.
        """
        return self._classify(docs).select("doc_id", "class_id", "n_links")

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per cluster, keeping its first document with all columns."""
        first_docs = self._classify(docs).filter("is_first")
        passthrough = ColumnPassthrough(docs)
        deduplicated = (
            passthrough.keyed()
            .join(first_docs, "doc_key", "left_semi")
            .dropDuplicates(["doc_key"])
        )
        return passthrough.restore(deduplicated)

    @property
    def branches(self) -> int:
        """Tokens sampled per split, chosen so a similar pair shares more than one on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def min_agreement(self) -> int:
        """Required signature matches: the highest cutoff within half the false negative budget."""
        cdf = np.cumsum(self._agreement_chances())
        return int(np.searchsorted(cdf, (1 - self.recall) / 2, side="right"))

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall at any split depth."""
        # A pair's shared paths form a branching process. A run misses the pair on extinction.
        match_rate = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        extinction_probs = np.zeros_like(match_rate)
        for _ in range(1000):
            extinction_probs = (
                1 - match_rate + match_rate * extinction_probs
            ) ** self.branches
        extinction_probs[: self.min_agreement] = 1
        pmf = self._agreement_chances()
        return next(n for n in count(1) if pmf @ extinction_probs**n <= 1 - self.recall)

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    def _classify(self, docs: DataFrame) -> DataFrame:
        texts = docs.selectExpr(
            f"{DOC_KEY} AS doc_key", "bigint(doc_id) AS doc_id", "text"
        )
        schema = "doc_key long, doc_id long, node long, tokens array<short>"
        first_doc = expr(f"min(struct({DOC_ORDER} AS place, doc_key, doc_id)) AS first")
        with scratch_tables(docs.sparkSession, "chosen-path") as store:
            signatures = store(
                map_text_chunks(
                    texts,
                    partial(_compute_signatures, self.shingle_words, self.seed),
                    schema,
                )
            )
            sets = signatures.groupBy("node").agg(
                first_doc, F.count("*").alias("copies"), first("tokens").alias("tokens")
            )
            sets = store(sets)
            members = store(self._shingles(texts, self._neighbourhoods(sets, store)))
            links = store(link_similar_members(members, JACCARD, self.threshold, store))
            return materialize(
                _assign_document_clusters(signatures, sets, links, store), "classes"
            )

    def _neighbourhoods(self, sets: DataFrame, store: Materializer) -> DataFrame:
        """Return the sets that have a candidate match, each with its component's ``root``."""
        members = store(self._buckets(sets, store).join(sets.drop("first"), "node"))
        relaxed_threshold = self.min_agreement / SIGNATURE_TOKENS
        candidate_links = store(
            link_similar_members(members, AGREEMENT, relaxed_threshold, store)
        )
        return connected_components(candidate_links, store).join(sets, "node")

    def _buckets(self, sets: DataFrame, store: Materializer) -> DataFrame:
        """Return the members of all final buckets, merging identical buckets into one ``group``."""
        signatures = sets.select("node", "tokens")
        initial_paths = signatures.selectExpr(
            "*", f"explode(sequence(1L, {self.runs})) AS path"
        )
        # A single shared token is usually boilerplate, so start counting buckets at depth two.
        # Nearly all are small by then, so only estimate similarity for those split further.
        active_paths = self._split(initial_paths)
        similarity = "0"
        final_buckets = []
        while True:
            paths = self._split(active_paths)
            is_final = f"count(*) <= {group_links.CELL_ROWS} OR {self.branches} * {similarity} >= 1"
            agg_exprs = (
                "count(*) AS n",
                "bit_xor(xxhash64(node)) AS group",
                f"{is_final} AS is_final",
            )
            buckets = store(aggregate(paths, ["path"], *agg_exprs).filter("n > 1"))
            members = store(paths.drop("tokens").join(buckets, "path"))
            final_buckets.append(members.filter("is_final").select("group", "node"))
            to_split = members.filter("NOT is_final").select("path", "node")
            if to_split.isEmpty():
                return reduce(DataFrame.unionByName, final_buckets).distinct()
            active_paths = to_split.join(signatures, "node")
            similarity = _MEAN_SIMILARITY

    def _split(self, paths: DataFrame) -> DataFrame:
        """Extend each set's path with its token at each signature position sampled by the path."""
        token = f"tokens[int(pmod(xxhash64(path, branch), {SIGNATURE_TOKENS}))]"
        branched = paths.selectExpr(
            "*", f"explode(sequence(1, {self.branches})) AS branch"
        )
        extended_path = f"xxhash64(path, branch, {token}) AS path"
        return branched.selectExpr("node", "tokens", extended_path)

    def _shingles(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        candidate_keys = candidates.selectExpr(
            "first.doc_key", "root AS group", "node", "copies"
        )
        candidate_texts = (
            texts.drop("doc_id")
            .join(candidate_keys, "doc_key")
            .dropDuplicates(["doc_key"])
        )
        schema = "group long, node long, copies long, tokens array<long>"
        return map_text_chunks(
            candidate_texts, partial(_compute_shingles, self.shingle_words), schema
        )


def _compute_signatures(shingle_words: int, seed: int, piece: pa.RecordBatch) -> dict:
    shingles, offsets = TokenizedTexts.of(piece["text"]).shingle_sets(shingle_words)
    hashes = shingles.astype(np.uint32)
    salts = mix64(np.arange(SIGNATURE_TOKENS) + seed * SIGNATURE_TOKENS)
    tokens = np.empty((piece.num_rows, SIGNATURE_TOKENS), np.int16)
    for position, multiplier in enumerate(salts.astype(np.uint32) | 1):
        tokens[:, position] = reduce_rows(
            np.minimum, hashes * multiplier, offsets
        ).astype(np.int16)
    return {
        "doc_key": piece["doc_key"],
        "doc_id": piece["doc_id"],
        "node": reduce_rows(np.add, mix64(shingles), offsets).view(np.int64),
        "tokens": to_list_array(
            tokens.ravel(), np.arange(len(tokens) + 1) * SIGNATURE_TOKENS
        ),
    }


def _compute_shingles(shingle_words: int, piece: pa.RecordBatch) -> dict:
    tokens = to_list_array(
        *TokenizedTexts.of(piece["text"]).shingle_sets(shingle_words)
    )
    return {name: piece[name] for name in ("group", "node", "copies")} | {
        "tokens": tokens
    }


def _assign_document_clusters(
    signatures: DataFrame, sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    roots = connected_components(links, store)
    first_docs = store(
        roots.join(sets, "node").groupBy("root").agg(F.min("first").alias("leader"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    set_clusters = sets.join(roots.join(first_docs, "root"), "node", "left").join(
        link_counts, "node", "left"
    )
    set_clusters = set_clusters.selectExpr(
        "node",
        "coalesce(leader, first) AS leader",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return signatures.join(store(set_clusters), "node").selectExpr(
        "doc_key",
        "doc_id",
        "leader.doc_id AS class_id",
        "n_links",
        "doc_key = leader.doc_key AS is_first",
    )
