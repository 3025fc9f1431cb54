"""Identify a table's feature columns and classify them as numeric or categorical."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from gapwise.functions.sql import array, quoted, text

# Key, ordering and label columns. Every other column is a feature.
RECORD_COLUMNS = (
    "record_id",
    "stream_id",
    "event_ts",
    "arrived_ts",
    "ready_ts",
    "seq",
    "label",
)

# Column names reserved for operator output. Names with an internal prefix are also reserved.
RESERVED_COLUMNS = frozenset(
    "accuracy approved bought budget_policy budget_rate cost cost_strategy draws gain gaps"
    " has_truth k kappa late levels load merits n_filled n_gaps n_imputed n_missing numbers period"
    " picks predicted ranking reason requested scorer scores spent stale state strategy threshold"
    " window_size".split()
)
ESCAPE_PREFIX = "feature_"
_RESERVED_PREFIXES = ("_", "true_", ESCAPE_PREFIX)


def escape_feature_name(name: str) -> str:
    """Prefix a feature name if it is reserved, e.g. ``cost`` becomes ``feature_cost``."""
    is_reserved = name.lower() in RESERVED_COLUMNS or name.lower().startswith(
        _RESERVED_PREFIXES
    )
    return ESCAPE_PREFIX + name if is_reserved else name


def true_column(feature: str) -> str:
    """Return the name of the column that holds the provider's value for a feature."""
    return f"true_{feature}"


@dataclass(frozen=True)
class Features:
    """Feature columns grouped by type.

    Numeric features come first. This order defines ``feature_idx`` and the layout of every
    per-feature array, and breaks ties between equal merits. Column names are escaped with
    `escape_feature_name`; prices, purchases and merits use the original feature names.
    """

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        exclude: Collection[str] = RECORD_COLUMNS,
        as_categorical: Collection[str] = (),
    ) -> "Features":
        """Infer types from the schema: numbers and booleans are numeric, strings categorical."""
        numeric, categorical = [], []
        for field in df.schema:
            if field.name in exclude:
                continue
            if field.name in as_categorical or isinstance(field.dataType, StringType):
                categorical.append(escape_feature_name(field.name))
            elif isinstance(field.dataType, (NumericType, BooleanType)):
                numeric.append(escape_feature_name(field.name))
            else:
                dtype = field.dataType.simpleString()
                raise ValueError(
                    f"the feature {field.name!r} is a {dtype}, not a number or text"
                )
        return cls(tuple(numeric), tuple(categorical))

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def own_names(self) -> tuple[str, ...]:
        """The original, unescaped feature names."""
        return tuple(name.removeprefix(ESCAPE_PREFIX) for name in self.names)

    @property
    def name_array(self) -> str:
        """SQL for an array of the original feature names."""
        return array(map(text, self.own_names), "string")

    @property
    def gaps(self) -> str:
        """SQL for a boolean array marking which features are null in a cleaned record."""
        return array((f"{quoted(name)} IS NULL" for name in self.names), "boolean")

    def shield(self, df: DataFrame) -> DataFrame:
        """Rename feature columns to their escaped names, unless they are already escaped."""
        if set(self.names) <= set(df.columns):
            return df
        rename_map = dict(zip(self.own_names, self.names))
        return df.toDF(*(rename_map.get(name, name) for name in df.columns))

    def named(self, indices: str) -> str:
        """Return SQL that maps an array of feature indices to feature names."""
        return f"transform({indices}, i -> {self.name_array}[i])"

    def each(self, template: str) -> list[str]:
        """Substitute ``{value}``, ``{truth}``, ``{name}`` and ``{position}`` for each feature."""
        return [
            template.format(
                value=quoted(name),
                truth=quoted(true_column(name)),
                name=text(original),
                position=i,
            )
            for i, (name, original) in enumerate(zip(self.names, self.own_names))
        ]

    def count_where(self, condition: str) -> str:
        """Return SQL that counts the features matching a condition template (see `each`)."""
        return " + ".join(self.each(f"if({condition}, 1, 0)"))

    def names_where(self, condition: str) -> str:
        """Return SQL for the names of the features matching a condition template (see `each`)."""
        return f"array_compact({array(self.each(f'if({condition}, {{name}}, NULL)'), 'string')})"
