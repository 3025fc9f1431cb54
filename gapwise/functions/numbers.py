"""SQL helpers for non-finite values, scaling and score precision."""

from collections.abc import Sequence

# Compare scores at nine decimal places so that floating-point error cannot flip a decision.
SCORE_SCALE = 10**9
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def quantize_score(score: str) -> str:
    """Return SQL that multiplies a score by ``SCORE_SCALE`` and rounds it to a whole number."""
    return f"rint(({score}) * {SCORE_SCALE})"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Return SQL for unclipped min-max scaling. A zero-width or unknown range yields 0."""
    return (
        f"CASE WHEN {high} > {low} THEN ({value} - {low}) / ({high} - {low})"
        f" WHEN {value} IS NOT NULL THEN 0D END"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 for a zero denominator or a null operand."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def approximate_quantiles(value: str, quantiles: Sequence[float]) -> str:
    """Return a SQL aggregate that estimates an array of quantiles from a compact sketch."""
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in quantiles)
    return f"percentile_approx({value}, array({quantiles_sql}), {QUANTILE_ACCURACY})"
