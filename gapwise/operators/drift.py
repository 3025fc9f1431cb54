"""Synthetic data with abrupt concept drift, for measuring how quickly a policy adapts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapwise.functions.draws import DEFAULT_SEED, uniform
from gapwise.functions.numbers import finite_or_null
from gapwise.functions.sql import array, derive, text

# Levels of the generated categorical features, and the label rules before and after the drift.
COLORS = ("red", "blue", "green")
SHAPES = ("circle", "square", "triangle")
EARLY_RULE = f"{finite_or_null('x')} > 0.5"
LATE_RULE = "color = 'red'"


def add_drifting_labels(
    df: DataFrame,
    switch_at: int,
    early_rule: str = EARLY_RULE,
    late_rule: str = LATE_RULE,
) -> DataFrame:
    """Add a 0/1 ``label`` from SQL ``early_rule`` while ``seq < switch_at``, then ``late_rule``."""
    return derive(df, label=f"int(if(seq < {switch_at}, {early_rule}, {late_rule}))")


def generate_drifting_records(
    spark: SparkSession, n_rows: int, switch_at: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate independent uniform features with a label that depends on ``x``, then ``color``."""

    def random_choice_sql(name: str, levels: Sequence[str]) -> str:
        index = f"int({uniform(seed, name, 'id')} * {len(levels)})"
        return f"{array(map(text, levels), 'string')}[{index}] AS {name}"

    records = spark.range(n_rows).selectExpr(
        "id AS seq",
        f"{uniform(seed, 'x', 'id')} AS x",
        f"{uniform(seed, 'y', 'id')} AS y",
        random_choice_sql("color", COLORS),
        random_choice_sql("shape", SHAPES),
    )
    return add_drifting_labels(records, switch_at)
