"""Gene set enrichment analysis of each lineage's full gene ranking (Subramanian et al. 2005).

Genes are ranked by differential dependency between a lineage's models and all other models. A
pathway's enrichment score is the maximum of a running sum over that ranking, which increases at
member genes and decreases at all others. Genes in a pathway tend to be correlated, so the null
distribution is built by permuting the models' lineage labels rather than the genes.

The matrix cells are shuffled once, regardless of the number of permutations: each model row holds
its labels for all permutations, and each task aggregates a stripe (a subset of genes) over a shard
of models. Labels are replicated to every stripe in which the model has a score. To limit this,
genes with similar model coverage share a stripe, so models screened on a small panel appear in very
few stripes. Single-shard stripes emit final z-scores, which are less than half the size of sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from genelean.analysis.basics import (
    DEFAULT_SEED,
    gene_pathways,
    filter_identified_scores,
    lineages,
)
from genelean.analysis.score_matrix import ScoreMatrix, block_cells
from genelean.operators.blocks import (
    BLOCK_ROWS,
    bounded_collect,
    flatten_lists,
    from_binary,
    map_blocks,
    map_groups,
    to_binary,
)
from genelean.operators.comparison import with_q_values
from genelean.operators.joins import LookupTable, lookup
from genelean.session import get_group_split_threshold
from genelean.workspace import checkpoint_releasing

_MAX_LINEAGES = 10_000
_MAX_MEMBERSHIPS = 4_000_000
_MODELS_PER_SET = 10_000
_SUMS_PER_TASK = 1 << 22
# Each shard emits all partial sums for its stripe, so it holds this many groups' worth of cells.
_GROUPS_PER_SHARD = 20
# Also cap models per shard: for sparse genes, nearly every cell needs a copy of a model's labels.
_MODEL_GROUPS_PER_SHARD = 3
# Narrower stripes would cost more in label replication than they save in partial sums.
_NARROW_STRIPE = 64
# Fixed-point scale for z-scores; digits beyond nine decimal places are rounding error.
_Z_UNITS = 1e9
_LABELLINGS_PER_TASK = 16
_MIN_MODELS_PER_SIDE = 3


def ranked_pathway_enrichment(
    effects: DataFrame,
    metadata: DataFrame,
    annotations: DataFrame,
    permutations: int = 199,
    min_genes: int = 5,
    seed: int = DEFAULT_SEED,
    further_permutations: int = 800,
) -> DataFrame:
    """Run GSEA for each lineage and pathway with at least ``min_genes`` ranked genes.

    A gene is ranked if it is scored in at least three models inside and three outside the lineage.
    ``leading_genes`` is the size of the leading-edge subset. ``normalized_score`` is the enrichment
    score divided by its mean under permutation. ``p_value`` is the fraction of labellings,
    including the observed one, that score at least as high, and ``q_value`` is its
    Benjamini-Hochberg adjustment. If none of the initial ``permutations`` scores that high,
    ``further_permutations`` more are run to resolve a smaller p-value.
    """
    lineage_lookup = LookupTable(lineages(metadata), "model_id")
    lineage_names = bounded_collect(
        lineage_lookup.table.select("lineage").distinct(), _MAX_LINEAGES, "lineages"
    )
    lineage_names = lineage_names["lineage"].combine_chunks().sort()
    scores = lineage_lookup.join(filter_identified_scores(effects), "left_semi")
    matrix = ScoreMatrix.of(scores, "entrez_id", min_scores=2 * _MIN_MODELS_PER_SIDE)
    memberships = gene_pathways(annotations)

    def score_permutations(
        count: int, rng_stream: int, members: DataFrame, tested_lineages: pa.Array
    ):
        labels = _permuted_labels(
            matrix, lineage_lookup.table, lineage_names, count, [seed, rng_stream]
        )
        stripes = _split_genes_into_stripes(
            matrix, (len(tested_lineages) + 1) * (count + 1)
        )
        sums = _lineage_sums(
            matrix, stripes, labels, lineage_names, tested_lineages, count + 1
        )
        pathways = _PathwayMembership.of(members, matrix.genes, min_genes)
        return _enrichment_scores(
            sums, matrix, stripes, tested_lineages, pathways, count + 1
        )

    test_keys = ["lineage", "pathway"]
    observed_sql = "max(if(labelling = 0, {}, NULL))".format
    permuted_mean_sql = "avg(if(labelling > 0, score, NULL))"
    exceedance_count_sql = "count_if(score >= enrichment_score - 1e-12D)"
    enrichment_sql = f"{observed_sql('score')} OVER (PARTITION BY lineage, pathway) AS enrichment_score"
    tests, metrics = checkpoint_releasing(
        score_permutations(permutations, 0, memberships, lineage_names)
        .selectExpr("*", enrichment_sql)
        .where("enrichment_score IS NOT NULL")
        .groupBy(*test_keys)
        .agg(
            *(
                expr(observed_sql(c)).alias(c)
                for c in ("ranked_genes", "pathway_genes", "leading_genes")
            ),
            expr("max(enrichment_score) AS enrichment_score"),
            expr(
                f"try_divide(max(enrichment_score), {permuted_mean_sql}) AS normalized_score"
            ),
            expr(f"{exceedance_count_sql} AS reached"),
            expr("count(*) AS tried"),
        ),
        unreached=expr("count_if(reached = 1)"),
    )
    columns = tests.drop("reached", "tried").columns
    p_value_sql = "reached / tried"
    if metrics["unreached"] and further_permutations:
        retests = tests.where("reached = 1").select(*test_keys, "enrichment_score")
        retest_members = memberships.join(retests, "pathway", "left_semi")
        lineage_table = bounded_collect(
            retests.select("lineage").distinct(), len(lineage_names), "lineages"
        )
        retest_lineages = lineage_table["lineage"].combine_chunks().sort()
        retest_scores = score_permutations(
            further_permutations, 1, retest_members, retest_lineages
        )
        retest_counts = (
            lookup(retest_scores, retests, test_keys, "inner")
            .where("labelling > 0")
            .groupBy(*test_keys)
            .agg(
                expr(f"{exceedance_count_sql} AS reached_later"),
                expr("count(*) AS tried_later"),
            )
        )
        tests = tests.join(retest_counts, test_keys, "left")
        p_value_sql = (
            "(reached + zeroifnull(reached_later)) / (tried + zeroifnull(tried_later))"
        )
    return with_q_values(
        tests.selectExpr(*columns, f"{p_value_sql} AS p_value"), test_keys
    )


@dataclass(frozen=True)
class _PathwayMembership:
    """Pathway memberships stored as parallel arrays of pathway and gene indices."""

    names: pa.Array
    pathway_nos: np.ndarray
    gene_nos: np.ndarray
    gene_count: int
    min_genes: int

    @classmethod
    def of(
        cls, memberships: DataFrame, genes: pa.Array, min_genes: int
    ) -> _PathwayMembership:
        ranked_genes = memberships.sparkSession.createDataFrame(
            pa.table({"entrez_id": genes})
        )
        ranked_memberships = memberships.join(
            broadcast(ranked_genes), "entrez_id", "left_semi"
        )
        members = bounded_collect(
            ranked_memberships, _MAX_MEMBERSHIPS, "pathway members"
        )
        names = pc.unique(members["pathway"])
        pathway_indices = (
            pc.index_in(members["pathway"], names).to_numpy().astype(np.int64)
        )
        gene_indices = pc.index_in(members["entrez_id"], genes).to_numpy()
        return cls(names, pathway_indices, gene_indices, len(genes), min_genes)

    def walk(self, ranking: np.ndarray, weights: np.ndarray) -> dict[str, object]:
        """Compute each pathway's maximum running sum, which can only occur at a member gene."""
        rank_by_gene = np.full(self.gene_count, -1)
        rank_by_gene[ranking] = np.arange(len(ranking))
        ranks = rank_by_gene[self.gene_nos]
        sizes = np.bincount(self.pathway_nos[ranks >= 0], minlength=len(self.names))
        is_testable = (sizes >= self.min_genes) & (sizes < len(ranking))
        mask = (ranks >= 0) & is_testable[self.pathway_nos]
        ranks = np.sort(self.pathway_nos[mask] * len(ranking) + ranks[mask]) % len(
            ranking
        )

        sizes = sizes[is_testable]
        starts = np.cumsum(sizes) - sizes
        hit_weights = weights[ranks] + 1e-9
        hit_weights /= np.repeat(np.add.reduceat(hit_weights, starts), sizes)
        hit_cumsum = np.cumsum(hit_weights) - np.repeat(np.arange(len(sizes)), sizes)
        prior_hits = np.arange(len(ranks)) - np.repeat(starts, sizes)
        running_sum = hit_cumsum - (ranks - prior_hits) / np.repeat(
            len(ranking) - sizes, sizes
        )
        peaks = np.maximum.reduceat(running_sum, starts)
        hits_at_peak = np.where(
            running_sum == np.repeat(peaks, sizes), prior_hits + 1, len(ranking)
        )
        return {
            "pathway": self.names.filter(is_testable),
            "ranked_genes": np.full(len(sizes), len(ranking)),
            "pathway_genes": sizes,
            "leading_genes": np.minimum.reduceat(hits_at_peak, starts),
            "score": np.clip(peaks, 0, 1),
        }


def _permuted_labels(
    matrix: ScoreMatrix,
    model_lineages: DataFrame,
    lineage_names: pa.Array,
    permutations: int,
    seeds: list[int],
) -> DataFrame:
    """Return each model's lineage index for every labelling; labelling 0 is the observed one.

    Each permutation is uniform over all models, regardless of their number: labels are first
    sampled without replacement into buckets of models, then permuted within each bucket.
    """
    num_buckets = matrix.model_count // _MODELS_PER_SET + 1
    models = matrix.rows.join(model_lineages, expr("id = model_id")).selectExpr(
        "id", "lineage", f"pmod(xxhash64(id), {num_buckets}) AS set_no"
    )
    counts = models.groupingSets([["lineage"], ["set_no"]], "lineage", "set_no").count()
    totals = np.zeros(len(lineage_names), np.int64)
    bucket_sizes = np.zeros(num_buckets, np.int64)
    for row in bounded_collect(
        counts, len(lineage_names) + num_buckets, "lineages and sets"
    ).to_pylist():
        if row["lineage"] is None:
            bucket_sizes[row["set_no"]] = row["count"]
        else:
            totals[lineage_names.index(row["lineage"]).as_py()] = row["count"]

    def permute_bucket(key, batches):
        bucket = pa.concat_batches(list(batches)).sort_by("id")
        columns = [pc.index_in(bucket["lineage"], lineage_names).to_numpy()]
        for labelling in range(permutations):
            label_counts = _sample_label_counts(
                totals, bucket_sizes, key[0], [*seeds, labelling]
            )
            rng = np.random.default_rng([*seeds, labelling, *key])
            columns.append(
                rng.permutation(np.arange(len(lineage_names)).repeat(label_counts))
            )
        labels = np.stack(
            columns, axis=1, dtype=_label_dtype(lineage_names), casting="unsafe"
        )
        yield {"id": bucket["id"], "labels": to_binary(labels)}

    return map_groups(
        models, ["set_no"], permute_bucket, "id string, labels binary", num_buckets
    )


def _label_dtype(lineage_names: pa.Array) -> np.dtype:
    return np.min_scalar_type(len(lineage_names))


def _sample_label_counts(
    totals: np.ndarray, bucket_sizes: np.ndarray, bucket_idx: int, seeds: list[int]
) -> np.ndarray:
    """Sample one bucket's label counts by seeded bisection, so all tasks draw the same splits."""
    low, high = 0, len(bucket_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([*seeds, low, high])
        left_counts = rng.multivariate_hypergeometric(
            totals, bucket_sizes[low:middle].sum()
        )
        if bucket_idx < middle:
            totals, high = left_counts, middle
        else:
            totals, low = totals - left_counts, middle
    return totals


def _split_genes_into_stripes(
    matrix: ScoreMatrix, sums_per_gene: int
) -> list[np.ndarray]:
    """Partition the rankable gene indices into stripes, ordered by increasing model coverage."""
    rankable = np.flatnonzero(
        (matrix.counts >= 2 * _MIN_MODELS_PER_SIDE) & (matrix.deviations > 0)
    )
    rankable = rankable[np.argsort(matrix.counts[rankable], kind="stable")]
    sparsity_levels = np.log2(matrix.model_count / matrix.counts[rankable]) // 2
    max_width = max(_SUMS_PER_TASK // sums_per_gene, 1)
    stripes = []
    for level in np.unique(sparsity_levels)[::-1]:
        genes = rankable[sparsity_levels == level]
        genes_per_shard = _cells_per_shard(matrix) // matrix.counts[genes].max()
        stripe_width = min(max_width, max(genes_per_shard, _NARROW_STRIPE))
        stripes += np.array_split(genes, math.ceil(len(genes) / stripe_width))
    return stripes


def _cells_per_shard(matrix: ScoreMatrix) -> int:
    return _GROUPS_PER_SHARD * get_group_split_threshold(matrix.rows.sparkSession)


def _shard_count(matrix: ScoreMatrix, genes: np.ndarray) -> int:
    num_cells = matrix.counts[genes].sum()
    max_models = _MODEL_GROUPS_PER_SHARD * get_group_split_threshold(
        matrix.rows.sparkSession
    )
    num_models = min(num_cells, matrix.model_count)
    return math.ceil(max(num_cells / _cells_per_shard(matrix), num_models / max_models))


def _split_rows_by_stripe(
    matrix: ScoreMatrix,
    stripes: list[np.ndarray],
    shard_counts: list[int],
    labels: DataFrame,
) -> DataFrame:
    """Emit labels, scores and in-stripe gene positions for each model and stripe with scores."""
    stripe_by_gene, position_by_gene = np.full((2, len(matrix.genes)), -1, np.int32)
    for stripe_idx, genes in enumerate(stripes):
        stripe_by_gene[genes], position_by_gene[genes] = stripe_idx, np.arange(
            len(genes)
        )

    def split_block(block):
        row_indices, gene_indices, scores = block_cells(block)
        stripe_indices = stripe_by_gene[gene_indices]
        for stripe in np.unique(stripe_indices[stripe_indices >= 0]):
            cell_indices = np.flatnonzero(stripe_indices == stripe)
            rows, starts = np.unique(row_indices[cell_indices], return_index=True)
            offsets = np.append(starts, len(cell_indices)).astype(np.int32)
            yield {
                "stripe": np.full(len(rows), stripe),
                "shard": block["draw"].to_numpy()[rows] % shard_counts[stripe],
                "labels": block["labels"].take(rows),
                "places": pa.ListArray.from_arrays(
                    offsets, position_by_gene[gene_indices[cell_indices]]
                ),
                "scores": pa.ListArray.from_arrays(offsets, scores[cell_indices]),
            }

    rows = lookup(matrix.rows, labels, "id", "inner").selectExpr(
        "*", "xxhash64(id) AS draw"
    )
    schema = "stripe int, shard bigint, labels binary, places array<int>, scores array<double>"
    return map_blocks(rows, split_block, schema)


def _lineage_sums(
    matrix: ScoreMatrix,
    stripes: list[np.ndarray],
    labels: DataFrame,
    lineage_names: pa.Array,
    tested_lineages: pa.Array,
    num_labellings: int,
) -> DataFrame:
    """Count and sum scores by tested lineage and gene, for each labelling, stripe and shard.

    Single-shard stripes emit packed z-scores in ``z`` instead. ``filled`` is a validity bitmap
    marking the (lineage, gene) pairs that have values.
    """
    shard_counts = [_shard_count(matrix, genes) for genes in stripes]
    count_types = _count_dtypes(matrix, stripes)
    standardize = _make_standardizer(matrix)
    # Map all untested lineages to one sentinel index, whose sums are dropped from the output.
    index_by_label = (
        pc.index_in(lineage_names, tested_lineages)
        .fill_null(len(tested_lineages))
        .to_numpy()
        .astype(np.intp)
    )

    def aggregate_shard(key, batches):
        stripe, width = key[0], len(stripes[key[0]])
        # Store sums in the real part and counts in the imaginary part to compute both in one pass.
        totals = np.zeros((num_labellings, (len(tested_lineages) + 1) * width), complex)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                sizes = block["places"].value_lengths().to_numpy().astype(np.intp)
                positions = flatten_lists(block["places"]).astype(np.intp)
                scores = flatten_lists(block["scores"])
                increments = scores + 1j
                for total, label in zip(
                    totals, from_binary(block["labels"], _label_dtype(lineage_names)).T
                ):
                    flat_indices = np.repeat(index_by_label[label] * width, sizes)
                    flat_indices += positions
                    np.add.at(total, flat_indices, increments)
        totals = totals[:, :-width]
        values = dict.fromkeys(
            ["z", "counts", "sums"], pa.nulls(num_labellings, pa.binary())
        )
        if shard_counts[stripe] == 1:
            by_lineage = (total.reshape(-1, width) for total in totals)
            z_scores = [
                standardize(stripes[stripe], agg.imag, agg.real).ravel()
                for agg in by_lineage
            ]
            valid_masks = [~np.isnan(z) for z in z_scores]
            values["z"] = [
                _pack_integers(z[mask]) for z, mask in zip(z_scores, valid_masks)
            ]
        else:
            valid_masks = totals.imag > 0
            partials = [total[mask] for total, mask in zip(totals, valid_masks)]
            values["counts"] = [
                total.imag.astype(count_types[stripe]).tobytes() for total in partials
            ]
            values["sums"] = [total.real.tobytes() for total in partials]
        yield {
            "labelling": np.arange(num_labellings),
            "stripe": np.full(num_labellings, stripe),
            "filled": to_binary(np.packbits(valid_masks, axis=1)),
            **values,
        }

    stripe_rows = _split_rows_by_stripe(matrix, stripes, shard_counts, labels)
    schema = (
        "labelling int, stripe int, filled binary, z binary, counts binary, sums binary"
    )
    return map_groups(
        stripe_rows, ["stripe", "shard"], aggregate_shard, schema, sum(shard_counts)
    )


def _make_standardizer(matrix: ScoreMatrix) -> Callable[..., np.ndarray]:
    """Build a function mapping lineage-gene counts and sums to fixed-point z (NaN if unranked)."""
    model_counts = matrix.counts
    means = matrix.means
    deviations = matrix.deviations

    def standardize(genes, in_count, in_sum):
        is_ranked = (
            np.minimum(in_count, model_counts[genes] - in_count) >= _MIN_MODELS_PER_SIDE
        )
        n = np.where(is_ranked, in_count, np.nan)
        std_error = deviations[genes] * np.sqrt(n * (1 - n / model_counts[genes]))
        return np.rint((in_sum - n * means[genes]) / std_error * _Z_UNITS)

    return standardize


def _pack_integers(values: np.ndarray) -> bytes:
    """ZigZag-encode integers and serialize them as byte planes, least significant first.

    The high bytes form runs of zeros: trailing runs are stripped and the rest compress well.
    """
    integers = values.astype(np.int64)
    zigzag = ((integers << 1) ^ (integers >> 63)).astype("<u8")
    return zigzag.view(np.uint8).reshape(-1, 8).T.tobytes().rstrip(b"\0")


def _unpack_integers(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(packed.ljust(8 * count, b"\0"), np.uint8).reshape(8, count)
    zigzag = np.frombuffer(planes.T.tobytes(), "<u8")
    return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)


def _count_dtypes(matrix: ScoreMatrix, stripes: list[np.ndarray]) -> list[np.dtype]:
    return [np.min_scalar_type(matrix.counts[genes].max()) for genes in stripes]


def _enrichment_scores(
    sums: DataFrame,
    matrix: ScoreMatrix,
    stripes: list[np.ndarray],
    lineage_names: pa.Array,
    pathways: _PathwayMembership,
    num_labellings: int,
) -> DataFrame:
    """Compute the enrichment score for each pathway, labelling and lineage in ``lineage_names``."""
    gene_count = len(matrix.genes)
    standardize = _make_standardizer(matrix)
    count_types = _count_dtypes(matrix, stripes)

    def score_labelling(key, batches):
        scaled_z = np.full((len(lineage_names), gene_count), np.nan)
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            stripe = row["stripe"]
            genes = stripes[row["stripe"]]
            valid_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["filled"], np.uint8)) > 0
            )
            lineage_indices, positions = np.divmod(valid_indices, len(genes))
            if row["z"] is not None:
                scaled_z[lineage_indices, genes[positions]] = _unpack_integers(
                    row["z"], len(valid_indices)
                )
            else:
                total = totals.setdefault(
                    stripe, np.zeros((2, len(lineage_names), len(genes)))
                )
                total[0, lineage_indices, positions] += np.frombuffer(
                    row["counts"], count_types[stripe]
                )
                total[1, lineage_indices, positions] += np.frombuffer(row["sums"])
        for stripe, total in totals.items():
            scaled_z[:, stripes[stripe]] = standardize(stripes[stripe], *total)
        for name, lineage_z in zip(lineage_names, scaled_z):
            genes = np.flatnonzero(~np.isnan(lineage_z))
            if len(genes) <= pathways.min_genes:
                continue
            z_scores = lineage_z[genes] / _Z_UNITS
            order = np.argsort(z_scores, kind="stable")
            results = pathways.walk(genes[order], np.abs(z_scores[order]))
            size = len(results["score"])
            yield {
                "labelling": np.full(size, key[0]),
                "lineage": pa.repeat(name, size),
                **results,
            }

    schema = """labelling int, lineage string, pathway string, ranked_genes bigint,
        pathway_genes bigint, leading_genes bigint, score double"""
    return map_groups(
        sums,
        ["labelling"],
        score_labelling,
        schema,
        num_labellings // _LABELLINGS_PER_TASK,
    )
