"""Predicates and report formatting for dependency scores."""

import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    greatest,
    isnan,
    least,
    when,
)

ESSENTIAL_THRESHOLD = -1.0

# Search result format: model, gene id and score in padded columns, then the essential suffix.
REPORT_LINE_FORMAT = "%-15s | %-10s | %-10.4f"
ESSENTIAL_SUFFIX = " (Essential)"


def is_finite(score_col: str = "dependency_score") -> Column:
    """Return whether a score is finite, using a range check to allow predicate pushdown."""
    return expr(
        f"{score_col} >= {-sys.float_info.max} AND {score_col} <= {sys.float_info.max}"
    )


def finite_or_null(score_col: str = "dependency_score") -> Column:
    """Replace NaN and infinite scores with null."""
    return when(is_finite(score_col), col(score_col))


def clamped_mean(score_col: str = "dependency_score") -> Column:
    """Return the mean clamped to [min, max], so identical scores average to exactly that score.

    Floating-point error in a plain mean would break ties arbitrarily. NaN is preserved.
    """
    mean = avg(score_col)
    clamped = least(greatest(mean, F.min(score_col)), F.max(score_col))
    return when(isnan(mean), mean).otherwise(clamped)


def is_essential(
    score_col: str = "dependency_score", threshold: float = ESSENTIAL_THRESHOLD
) -> Column:
    """Return whether a score is at or below the threshold (false for NaN, null for null)."""
    return col(score_col) <= threshold


def format_report_line(model_id_col: str, entrez_id_col: str, score_col: str) -> Column:
    """Format a search result with a non-null score as a report line.

    The JVM rounds a double's shortest decimal form rather than its exact value, which misprints
    some scores by one digit, so this uses a Python UDF. Apply it after ranking the results.
    """
    return arrow_udf(_format_report_lines, "string")(
        model_id_col, entrez_id_col, score_col
    )


def _format_report_lines(
    models: pa.Array, genes: pa.Array, scores: pa.Array
) -> pa.Array:
    lines = [
        REPORT_LINE_FORMAT % (model or "", gene or "", score)
        + (ESSENTIAL_SUFFIX if score <= ESSENTIAL_THRESHOLD else "")
        for model, gene, score in zip(
            models.to_pylist(), genes.to_pylist(), scores.to_pylist()
        )
    ]
    return pa.array(lines, pa.string())
