"""Hard negatives for contrastive training, by exact scores from a residue number system.

Inner products of integer vectors are computed modulo several small primes. Each
modulus is a matrix product in 32-bit floats whose sums stay below 2**24, so it is
exact, and Chinese remaindering gives the signed score back. Two searches over all
vectors follow: the first finds each anchor's positives, the second the rows of other
labels whose score lies in the window that each positive sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reflexa.llm.exact_search import largest, merged_lists, search_tiles
from reflexa.session import fresh_dir

#: Pairwise coprime moduli; their product passes 2**55.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: Components whose products of residues, of 125 * 125 at most, add up to less than 2**24.
_EXACT_COMPONENTS = 1024


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from ``-prime // 2`` to ``prime // 2``."""
    low = np.remainder(values, prime)
    return np.where(low > prime // 2, low - prime, low).astype(np.float32)


def residue_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products, which must be below 2**53, from 32-bit matrix products modulo ``PRIMES``.

    Only as many primes are used as the longest vectors need.
    """
    def length(rows: np.ndarray) -> float:
        return float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)).max(initial=0.0))

    bound = 2 * length(queries) * length(vectors) * 1.001 + 2
    score, product = np.zeros((len(queries), len(vectors)), np.int64), 1
    for prime in PRIMES:
        if product > bound:
            break
        left, right = _residues(queries, prime), _residues(vectors, prime)
        found = np.zeros(score.shape, np.int64)
        for at in range(0, queries.shape[1], _EXACT_COMPONENTS):
            found += (left[:, at : at + _EXACT_COMPONENTS] @ right[:, at : at + _EXACT_COMPONENTS].T).astype(np.int64)
        # the next digit of the score in the mixed radix of the primes so far
        score += np.remainder((found - score) % prime * pow(product, -1, prime), prime) * product
        product *= prime
    return np.where(score > product // 2, score - product, score)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of other labels that score nearly as high as a positive, for every anchor and positive.

    ``vectors`` and ``anchors`` hold ``vec_id``, ``label`` and integer ``vector`` (see
    ``scaled_vectors``), have unique ids and should be stored. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores. For each of them
    the first ``negatives`` rows of other labels are returned whose score lies within
    ``window``, in percent of the positive's score. Higher scores come first, ties by
    smaller ``vec_id``. An anchor alone in its label has no rows, nor has a positive with
    a negative score, whose window is empty. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    def nearest(anchor: dict, rows: dict[str, np.ndarray], scores: np.ndarray) -> tuple[np.ndarray, ...]:
        same = np.flatnonzero((rows["label"] == anchor["label"]) & (rows["vec_id"] != anchor["vec_id"]))
        best = same[largest(scores[same], positives)]
        return np.full(len(best), anchor["vec_id"]), rows["vec_id"][best], scores[best]

    found, shards = search_tiles(vectors, anchors, nearest, "anchor_id long, positive_id long, positive_score long", residue_products)
    stored = fresh_dir(vectors.sparkSession, "positives")
    merged_lists(found, shards, ["anchor_id"], [F.desc("positive_score"), "positive_id"], positives).withColumnRenamed("rank", "place").write.parquet(stored)
    chosen = vectors.sparkSession.read.parquet(stored)

    def below(anchor: dict, rows: dict[str, np.ndarray], scores: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = ([share * p["positive_score"] for p in anchor["chosen"]] for share in window)
        low, high = [-(-x // 100) for x in low], [x // 100 for x in high]
        other = np.flatnonzero((rows["label"] != anchor["label"]) & (scores >= min(low)) & (scores <= max(high)))
        other = other[np.argsort(-scores[other], kind="stable")]
        falling = -scores[other]
        starts, ends = np.searchsorted(falling, [-x for x in high], "left"), np.searchsorted(falling, [-x for x in low], "right")
        picks = [other[a : max(a, min(b, a + negatives))] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        place = np.repeat([p["place"] for p in anchor["chosen"]], [len(p) for p in picks])
        picked = np.concatenate(picks)
        return np.full(len(picked), anchor["vec_id"]), place, rows["vec_id"][picked], scores[picked]

    asked = anchors.join(chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("place", "positive_score")).alias("chosen")), "vec_id")
    found, shards = search_tiles(vectors, asked, below, "anchor_id long, place long, negative_id long, negative_score long", residue_products)
    ranked = merged_lists(found, shards, ["anchor_id", "place"], [F.desc("negative_score"), "negative_id"], negatives)
    return ranked.join(chosen, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
