"""Detect file modifications and track changes across matrix and metadata releases."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, max_by, min_by, row_number

from genelean.functions.csv_text import split_fields
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.ordered import with_lag, with_running_sums
from genelean.operators.ranking import last_per_group
from genelean.session import get_group_split_threshold
from genelean.sources.deliveries import RELEASE_ORDER, Deliveries, collect_file_listing
from genelean.sources.matrices import Matrices, gene_columns, parse_score
from genelean.sources.metadata import listed_models
from genelean.sources.schemas import LABEL_COLUMNS
from genelean.workspace import checkpoint, create_local_dataframe

POLL_ORDER = ("polled_at", "poll_id")


def detect_modifications(polls: DataFrame) -> DataFrame:
    """Return polls whose ``modified_at`` differs from the previous poll of the same ``file_path``.

    An earlier timestamp also counts as a change, since it means an old copy was restored. Polls
    with a null path or modification time are ignored.
    """
    valid_polls = polls.where("file_path IS NOT NULL AND modified_at IS NOT NULL")
    change_kind = """CASE WHEN previous_modified_at IS NULL THEN 'first'
                   WHEN modified_at > previous_modified_at THEN 'newer'
                   WHEN modified_at < previous_modified_at THEN 'older' END AS change_kind"""
    with_previous = with_lag(valid_polls, ["file_path"], POLL_ORDER, ["modified_at"])
    return with_previous.selectExpr("*", change_kind).where("change_kind IS NOT NULL")


def release_cell_diff(matrices: Deliveries) -> DataFrame:
    """Return scores added, removed or changed between consecutive releases of each file path.

    Each model's old and new CSV lines are paired and then compared column by column, so only whole
    lines are shuffled and unchanged scores are never exploded into rows.
    """
    roles = _comparison_roles(matrices)
    lines = last_per_group(
        Matrices(matrices).accepted().where("model_id IS NOT NULL"),
        ["file_id", "model_id"],
        ["line_no"],
    )
    line_pairs = (
        roles.join(lines, "inner")
        .groupBy("release", "model_id")
        .agg(
            *(
                split_fields(_value_for_side(side, "record")).alias(side)
                for side in ("old", "new")
            )
        )
    )
    column_mappings = (
        roles.join(gene_columns(matrices.files), "inner")
        .groupBy("release", "raw_header")
        .agg(
            *(
                _value_for_side(side, "column_no - 1").alias(side)
                for side in ("old", "new")
            )
        )
        .groupBy("release")
        .agg(expr("collect_list(struct(raw_header, old, new)) AS columns"))
    )
    changed_fields_expr = """inline(transform(
        filter(columns, c -> NOT (old[c.old] <=> new[c.new])),
        c -> struct(c.raw_header, old[c.old] AS old_text, new[c.new] AS new_text)))"""
    return (
        lookup(line_pairs, column_mappings, "release", "inner")
        .selectExpr("release", "model_id", changed_fields_expr)
        .withColumns(
            {
                f"{side}_score": parse_score(col(f"{side}_text"))
                for side in ("old", "new")
            }
        )
        .where("NOT (old_score <=> new_score)")
        .selectExpr(
            "release AS file_id",
            "model_id",
            "raw_header",
            """CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            "old_score",
            "new_score",
        )
    )


def release_score_drift(matrices: Deliveries) -> DataFrame:
    """Compute each gene's Kolmogorov-Smirnov distance between consecutive releases.

    Each gene has about one score per line, so line counts identify releases whose gene groups are
    too large for one task. Those groups are split into slices; the rest need only one shuffle.
    """
    group_keys = ["release", "raw_header"]
    sides = ["old", "new"]
    line_counts = matrices.lines.groupBy("file_id").count()
    split_threshold = get_group_split_threshold(line_counts.sparkSession)
    is_large = F.sum("count").over(Window.partitionBy("release")) > split_threshold
    roles = checkpoint(
        _comparison_roles(matrices)
        .join(line_counts, "inner")
        .withColumn("large", is_large)
    )
    files_by_size = collect_file_listing(roles.select("large", "file_id")).group_by(
        "large"
    )

    def compute_running_counts(large: bool, file_ids: list[int]) -> DataFrame:
        group_roles = roles.where(col("large") == large).select(
            "file_id", "release", "side"
        )
        scores = Matrices(matrices.only(file_ids)).cells("raw_header", keep_empty=False)
        cells = lookup(scores, group_roles, "file_id", "inner")
        counts = (count_if(col("side") == side).alias(side) for side in sides)
        partitioned = cells if large else cells.repartition(*group_keys)
        value_counts = partitioned.groupBy(*group_keys, "dependency_score").agg(*counts)
        return with_running_sums(
            value_counts, group_keys, ["dependency_score"], sides, sliced=large
        )

    size_groups = files_by_size.aggregate([("file_id", "distinct")]).to_pylist()
    running_counts = [
        compute_running_counts(group["large"], group["file_id_distinct"])
        for group in size_groups
    ]
    format_mean_sql = (
        "sum(if({0} > 0, {0} * dependency_score, 0)) / sum({0}) AS {0}_avg".format
    )
    return (
        reduce(
            DataFrame.unionByName, running_counts or [compute_running_counts(False, [])]
        )
        .where("old_total > 0 AND new_total > 0")
        .groupBy(*group_keys)
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in sides),
            *(expr(format_mean_sql(side)) for side in sides),
            expr(
                "max(abs(old_so_far / old_total - new_so_far / new_total)) AS max_gap"
            ),
        )
        .withColumnRenamed("release", "file_id")
    )


def model_label_history(metadata: Deliveries) -> DataFrame:
    """Build an SCD Type 2 history of each model's disease labels.

    Each file is a full snapshot, so a validity interval also ends when a file omits the model.
    """
    files = collect_file_listing(metadata.files.select(*RELEASE_ORDER))
    files = files.sort_by([(column, "ascending") for column in RELEASE_ORDER])
    timestamps = files["modified_at"].to_pylist()
    releases = create_local_dataframe(
        metadata.files.sparkSession,
        "file_id bigint, release_no int, valid_from timestamp, valid_to timestamp",
        zip(files["file_id"].to_pylist(), count(), timestamps, [*timestamps[1:], None]),
    )
    # Gaps and islands: with at most one row per model and file, this difference is constant
    # across consecutive releases with the same labels.
    label_window = Window.partitionBy("model_id", *LABEL_COLUMNS).orderBy("release_no")
    island_id = col("release_no") - row_number().over(label_window)
    return (
        lookup(listed_models(metadata), releases, "file_id", "inner")
        .withColumn("run", island_id)
        .groupBy("model_id", *LABEL_COLUMNS, "run")
        .agg(
            min_by("file_id", "release_no").alias("first_file_id"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "release_no").alias("valid_to"),
        )
        .select("model_id", "first_file_id", *LABEL_COLUMNS, "valid_from", "valid_to")
    )


def _comparison_roles(matrices: Deliveries) -> LookupTable:
    """Map each ``file_id`` to the ``release`` and ``side`` (old or new) of its comparisons."""
    previous_id = lag("file_id").over(
        Window.partitionBy("file_path").orderBy(*RELEASE_ORDER)
    )
    pairs = matrices.files.select(
        col("file_id").alias("release"), previous_id.alias("earlier")
    )
    roles = pairs.where("earlier IS NOT NULL").selectExpr(
        "release", "stack(2, earlier, 'old', release, 'new') AS (file_id, side)"
    )
    return LookupTable(roles, "file_id")


def _value_for_side(side: str, value_expr: str) -> Column:
    return expr(f"max(if(side = '{side}', {value_expr}, NULL))")
