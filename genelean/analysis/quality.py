"""Data quality checks and audits. Failures are reported as result rows, never raised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, var_pop, zeroifnull

from genelean.analysis.basics import control_scores, filter_identified_scores
from genelean.analysis.exploration import mean_by_gene
from genelean.functions.scores import ESSENTIAL_THRESHOLD, finite_or_null, is_essential
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.ordered import with_running_sums
from genelean.sources.schemas import LABEL_COLUMNS
from genelean.workspace import checkpoint


def check_no_null_symbols(effects: DataFrame) -> DataFrame:
    """Return a single row reporting whether all gene symbols are non-null."""
    counts = effects.selectExpr(
        "count(*) AS row_count", "count_if(gene_symbol IS NULL) AS null_symbols"
    )
    return counts.selectExpr("*", "null_symbols = 0 AS passed")


def check_control_genes(
    effects: DataFrame, control_genes: DataFrame, threshold: float = ESSENTIAL_THRESHOLD
) -> DataFrame:
    """Check each essential control gene's mean score against ``threshold``. Unscored genes fail."""
    essential_genes = (
        control_genes.where("control_class = 'essential'")
        .select("gene_symbol")
        .distinct()
    )
    controls = LookupTable(essential_genes, "gene_symbol")
    means = mean_by_gene(controls.join(effects, "left_semi"))
    return essential_genes.join(means, "gene_symbol", "left").select(
        "gene_symbol",
        zeroifnull("score_count").alias("score_count"),
        "avg_score",
        is_essential("avg_score", threshold).eqNullSafe(True).alias("passed"),
    )


def metadata_join_audit(effects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Report, per model ID, whether the metadata join would yield unmatched or duplicate scores."""
    score_rows = effects.selectExpr("model_id", "1L AS scores")
    label_sets = metadata.groupBy("model_id", *LABEL_COLUMNS).agg(
        count("*").alias("listings")
    )
    return (
        score_rows.unionByName(
            label_sets.drop(*LABEL_COLUMNS), allowMissingColumns=True
        )
        .groupBy("model_id")
        .agg(
            expr("count(scores) AS score_rows"),
            expr("coalesce(sum(listings), 0) AS metadata_rows"),
            expr("count(listings) AS label_sets"),
        )
        .selectExpr(
            "*",
            """CASE WHEN model_id IS NULL THEN 'null_id'
                    WHEN metadata_rows = 0 THEN 'no_metadata'
                    WHEN score_rows = 0 THEN 'no_scores'
                    WHEN label_sets > 1 THEN 'conflicting'
                    WHEN metadata_rows > 1 THEN 'repeated'
                    ELSE 'ok' END AS status""",
            "score_rows * if(model_id IS NULL, 1, greatest(metadata_rows, 1)) AS enriched_rows",
        )
    )


def gene_identity_audit(effects: DataFrame) -> DataFrame:
    """Return the gene symbol and Entrez ID pairs that do not map one-to-one."""
    pairs = checkpoint(
        effects.where("gene_symbol IS NOT NULL")
        .fillna({"entrez_id": ""})
        .groupBy("gene_symbol", "entrez_id")
        .agg(count("*").alias("row_count"))
    )
    with_id = pairs.where("entrez_id != ''")
    audit = pairs
    for key, count_col in (
        ("gene_symbol", "ids_of_symbol"),
        ("entrez_id", "symbols_of_id"),
    ):
        audit = lookup(
            audit, with_id.groupBy(key).agg(count("*").alias(count_col)), key
        )
    return audit.fillna(0).where("ids_of_symbol != 1 OR symbols_of_id != 1")


def replicate_agreement(effects: DataFrame) -> DataFrame:
    """Measure the agreement between replicate scores of the same gene for each model."""
    replicates = (
        filter_identified_scores(effects)
        .groupBy("model_id", "entrez_id")
        .agg(
            count("*").alias("scores"),
            count_if(is_essential()).alias("essential"),
            var_pop("dependency_score").alias("variance"),
        )
        .where("scores > 1")
    )
    return replicates.groupBy("model_id").agg(
        expr("count(*) AS group_count"),
        expr("sum(scores) AS score_count"),
        expr("sqrt(sum(variance * scores) / sum(scores - 1)) AS pooled_sd"),
        expr("count_if(essential > 0 AND essential < scores) AS discordant_groups"),
    )


def screen_quality(effects: DataFrame, control_genes: DataFrame) -> DataFrame:
    """Compute each model's fraction of missing scores and separation between control classes.

    ``separation`` is the area under the ROC curve. The AUC and both medians are derived from
    running counts over the sorted control scores, which avoids a pairwise comparison.
    """
    row_stats = (
        effects.where("model_id IS NOT NULL")
        .groupBy("model_id")
        .agg(
            count("*").alias("row_count"),
            avg(finite_or_null().isNull().cast("int")).alias("missing_share"),
        )
    )
    counts_by_score = (
        control_scores(effects, control_genes)
        .groupBy("model_id", "dependency_score")
        .agg(
            expr("count_if(control_class = 'essential') AS essential"),
            expr("count_if(control_class = 'nonessential') AS nonessential"),
        )
    )
    classes = ["essential", "nonessential"]
    nonessential_above_sql = (
        "nonessential_total - nonessential_so_far + nonessential / 2"
    )
    control_stats = (
        with_running_sums(counts_by_score, ["model_id"], ["dependency_score"], classes)
        .groupBy("model_id")
        .agg(
            *(F.sum(name).alias(f"{name}_count") for name in classes),
            *(
                expr(_median_from_running_count(name)).alias(f"{name}_median")
                for name in classes
            ),
            expr(
                f"""try_divide(sum(essential * ({nonessential_above_sql})),
                               double(sum(essential)) * sum(nonessential)) AS separation"""
            ),
        )
    )
    return row_stats.join(control_stats, "model_id", "left").fillna(
        0, [f"{name}_count" for name in classes]
    )


def _median_from_running_count(count_col: str) -> str:
    lower = (
        f"min(if(2 * {count_col}_so_far >= {count_col}_total, dependency_score, NULL))"
    )
    upper = (
        f"min(if(2 * {count_col}_so_far > {count_col}_total, dependency_score, NULL))"
    )
    return f"({lower} + {upper}) / 2"
