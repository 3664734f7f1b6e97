"""Hamming distance similarity join for 64-bit codes, using the generalized pigeonhole principle.

Split the bits into m partitions, each with a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two codes within ``distance`` are within the threshold on some partition (Qin
et al., "GPH: similarity search in Hamming space", 2018). Any such allocation finds all matching
pairs, so each code uses the one with the lowest estimated number of probes and candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode

from genelean.operators.blocks import map_blocks, sum_blocks
from genelean.operators.joins import LookupTable

BITS = 64
BUCKET_LIMIT = 128

_HISTOGRAM_BITS = 11


def hamming_links(
    codes: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return ``(node, neighbor)`` edges that connect all codes within the Hamming ``distance``.

    ``codes`` is a checkpointed table of distinct, non-null longs in the column ``node``. Buckets
    with more than ``bucket_limit`` codes skip the pairwise join. Their codes are connected through
    midpoints instead, which produces the same components with a bounded number of rows per code.
    """
    if not 0 <= distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1} bits, not {distance}"
        )
    index = PigeonholeIndex.fit(codes, distance)
    if index is None:
        return codes.selectExpr("node", "node AS neighbor")
    entries = index.entries(codes)
    probes = index.probes(codes)
    join_keys = ["partition", "signature"]
    sizes = entries.groupBy(*join_keys).count()
    skewed = LookupTable(
        sizes.where(col("count") > bucket_limit), join_keys, buckets=F.count("*")
    )

    def find_matches(probes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        candidates = probes_df.join(
            entries_df.withColumnRenamed("node", "neighbor"), join_keys
        )
        is_match = f"neighbor < node AND bit_count(node ^ neighbor) <= {distance}"
        return candidates.where(is_match).select("node", "neighbor")

    if not skewed.measured["buckets"]:
        return find_matches(probes, entries)
    skewed_codes = (
        skewed.join(probes.unionByName(entries), "left_semi").select("node").distinct()
    )
    direct_edges = find_matches(
        skewed.join(probes, "left_anti"), skewed.join(entries, "left_anti")
    )
    return direct_edges.unionByName(_links_through_midpoints(skewed_codes, distance))


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions, plus histograms over all codes for estimating candidate counts.

    Each partition is counted in chunks of at most 11 bits, so the histograms have a fixed size.
    ``shares[chunk][value, d]`` is the fraction of codes at distance d from ``value`` on that chunk.
    """

    distance: int
    count: int
    partitions: list[tuple[int, ...]]
    shares: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, codes: DataFrame, distance: int) -> PigeonholeIndex | None:
        """Build the index in two passes over the codes, or return ``None`` for empty input."""

        def compute_moments(batch):
            bits = _bits(batch["node"].to_numpy(), range(BITS)).astype(np.float64)
            return [np.array(len(bits)), bits.T @ bits]

        totals = sum_blocks(codes, compute_moments)
        if totals is None:
            return None
        count = int(totals[0])
        partitions = group_correlated_bits(
            totals[1] / count, partition_count(count, distance)
        )
        chunks = [
            chunk
            for partition in partitions
            for chunk in _split_bit_partition(partition)
        ]

        def compute_histograms(batch):
            nodes = batch["node"].to_numpy()
            return [
                np.bincount(_extract_bit_values(nodes, c), minlength=1 << len(c))
                for c in chunks
            ]

        histograms = zip(chunks, sum_blocks(codes, compute_histograms))
        shares = {
            c: _shares_by_distance(counts / count, len(c), distance)
            for c, counts in histograms
        }
        return cls(distance, count, partitions, shares)

    def thresholds(self, nodes: np.ndarray) -> np.ndarray:
        """Return the per-partition thresholds that minimize each code's estimated cost."""
        costs = [
            _hamming_ball_sizes(len(partition), self.distance)
            + self._candidates(nodes, partition)
            for partition in self.partitions
        ]
        return allocate_thresholds(np.stack(costs, axis=1))[0]

    def entries(self, codes: DataFrame) -> DataFrame:
        """Return ``(partition, signature, node)``, masking each code to each partition's bits."""
        masks = [
            lit(_to_signed(sum(1 << bit for bit in bits))) for bits in self.partitions
        ]
        signatures = array(*(col("node").bitwiseAND(mask) for mask in masks))
        return codes.select(
            posexplode(signatures).alias("partition", "signature"), "node"
        )

    def probes(self, codes: DataFrame) -> DataFrame:
        """Return ``(partition, signature, node)`` for all signatures within a code's thresholds."""

        def enumerate_signatures(batch):
            nodes = batch["node"].to_numpy()
            thresholds = self.thresholds(nodes)
            for index, bits in enumerate(self.partitions):
                mask = _to_signed(sum(1 << bit for bit in bits))
                for radius in range(thresholds[:, index].max() + 1):
                    queries = nodes[thresholds[:, index] >= radius]
                    flips = _bit_flip_masks(bits, radius)
                    yield {
                        "partition": np.full(
                            len(queries) * len(flips), index, np.int32
                        ),
                        "signature": ((queries & mask)[:, None] ^ flips).ravel(),
                        "node": queries.repeat(len(flips)),
                    }

        return map_blocks(
            codes, enumerate_signatures, "partition int, signature long, node long"
        )

    def _candidates(self, nodes: np.ndarray, partition: Sequence[int]) -> np.ndarray:
        """Estimate a partition's candidate count within each radius, assuming independent chunks."""
        probs = np.zeros((len(nodes), self.distance + 1))
        probs[:, 0] = 1
        for chunk in _split_bit_partition(partition):
            chunk_probs = self.shares[chunk][_extract_bit_values(nodes, chunk)]
            sums = [
                (probs[:, : d + 1] * chunk_probs[:, d::-1]).sum(1)
                for d in range(self.distance + 1)
            ]
            probs = np.stack(sums, axis=1)
        return self.count * probs.cumsum(axis=1)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's minimum-cost valid thresholds and their cost, using dynamic programming.

    ``costs[code, partition, t]`` is the cost of threshold ``t``, up to the maximum distance.
    Threshold ``t`` uses ``t + 1`` of a ``distance + 1`` budget; -1 skips the partition at no cost.
    """
    n_codes, n_partitions, budget = costs.shape
    padded = np.concatenate([np.zeros((n_codes, n_partitions, 1)), costs], axis=2)
    min_costs = np.tile([0.0, *[np.inf] * budget], (n_codes, 1))
    choices = []
    for partition in range(n_partitions):
        options = [
            padded[:, partition, : b + 1] + min_costs[:, b::-1]
            for b in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    thresholds = np.empty((n_codes, n_partitions), np.int64)
    remaining = np.full(n_codes, budget)
    for partition in reversed(range(n_partitions)):
        used = choices[partition][np.arange(n_codes), remaining]
        thresholds[:, partition], remaining = used - 1, remaining - used
    return thresholds, min_costs[:, budget]


def partition_count(n_codes: int, distance: int) -> int:
    """Return the minimum-cost partition count for uniform codes. It does not affect the matches."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        partition_costs = _hamming_ball_sizes(width, distance) * (
            1 + n_codes / 2**width
        )
        return allocate_thresholds(np.tile(partition_costs, (1, n_partitions, 1)))[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    joint_probs: np.ndarray, n_partitions: int
) -> list[tuple[int, ...]]:
    """Build evenly sized partitions by greedily adding the bit most correlated with each one.

    ``joint_probs[i, j]`` is the fraction of codes with bits i and j set. Grouping correlated bits
    concentrates the skew in a few partitions, which codes in oversized buckets can then skip.
    """
    means = joint_probs.diagonal()
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(joint_probs - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(abs_corr, 0)
    unused, groups = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), n_partitions):
        group = []
        for _ in slots:
            group.append(
                unused.pop(
                    abs_corr[np.ix_(unused, group or unused)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def _links_through_midpoints(codes: DataFrame, distance: int) -> DataFrame:
    """Connect codes through midpoints, since any two codes within ``distance`` share one.

    Each code within a midpoint's outer radius is linked to the minimum code in its inner radius.
    """
    inner_radius = distance // 2
    outer_radius = math.ceil(distance / 2)
    flips = np.concatenate(
        [_bit_flip_masks(range(BITS), r) for r in range(outer_radius + 1)]
    )
    exploded = codes.select("node", explode(lit(flips)).alias("flip"))
    hub = f"min(if(bit_count(flip) <= {inner_radius}, node, NULL)) OVER (PARTITION BY node ^ flip)"
    return exploded.selectExpr("node", f"{hub} AS neighbor").where("neighbor != node")


def _shares_by_distance(shares: np.ndarray, width: int, distance: int) -> np.ndarray:
    values = np.arange(len(shares))[:, None]
    by_distance = [
        shares[values ^ _bit_flip_masks(range(width), d)].sum(axis=1)
        for d in range(distance + 1)
    ]
    return np.stack(by_distance, axis=1)


def _split_bit_partition(partition: Sequence[int]) -> list[tuple[int, ...]]:
    chunks = np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))
    return [tuple(chunk.tolist()) for chunk in chunks]


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, radius)) for radius in range(distance + 1)]
    )


def _bit_flip_masks(bits: Sequence[int], n_flips: int) -> np.ndarray:
    masks = (
        sum(1 << bit for bit in flipped_bits)
        for flipped_bits in combinations(bits, n_flips)
    )
    return np.fromiter(map(_to_signed, masks), np.int64)


def _bits(nodes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    return (nodes[:, None] >> np.array(positions)) & 1


def _extract_bit_values(nodes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    return _bits(nodes, positions) @ (1 << np.arange(len(positions)))


def _to_signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
