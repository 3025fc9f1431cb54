"""Labelled CSV: strict parsing with rejection reasons, schema inference and lossless export.

Parsing works on a table of lines (``file_id``, ``line_no``, ``line_text``) whose line 0 is the
header. Spark's built-in CSV parser tolerates stray quotes, which would hide malformed lines.

An explicit `CsvLayout` produces named columns. `CsvInference` infers a layout per file, accesses
values by position and stores names as data, so a header may contain any names, even duplicates.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapwise.features import Features
from gapwise.functions.numbers import finite_or_null
from gapwise.functions.sql import aggregate, array, derive, evaluate_once, quoted, text
from gapwise.plans.cluster import look_up
from gapwise.plans.streams import order_streams
from gapwise.sources.store import StoredTable

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_LINE_COLUMNS = {"file_id", "line_no", "line_text", "status", "label"}
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CsvLayout:
    """The expected header, numeric columns and target column of a CSV file."""

    header: tuple[str, ...]
    numeric: tuple[str, ...]
    target: str

    def __post_init__(self):
        unknown = {self.target, *self.numeric} - set(self.header)
        if unknown:
            raise ValueError(f"not in the header: {', '.join(sorted(unknown))}")
        if reserved := sorted(
            _LINE_COLUMNS.intersection(map(str.lower, self.features.names))
        ):
            raise ValueError(
                f"parsed lines use the name {reserved[0]}; read such files by inference"
            )

    @property
    def features(self) -> Features:
        names = [name for name in self.header if name != self.target]
        return Features(
            tuple(name for name in names if name in self.numeric),
            tuple(name for name in names if name not in self.numeric),
        )


@dataclass(frozen=True)
class CsvInference:
    """Options for inferring each file's layout from its contents.

    Attributes:
        target: The class column, by name or by position; negative positions count from the end.
        ignore: Names of columns to exclude from the features.
        numeric_share: Minimum fraction of non-missing fields that must be numbers for a column to
            be numeric. If below 1, lines with text in a numeric column are rejected.
    """

    target: str | int = -1
    ignore: tuple[str, ...] = ()
    numeric_share: float = 1.0

    @property
    def target_position(self) -> str:
        """SQL expression for the target's index in a header's ``fields``."""
        if isinstance(self.target, str):
            return f"array_position(fields, {text(self.target)}) - 1"
        return f"{self.target} + if({self.target} < 0, size(fields), 0)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a table of lines, with each file's path as its ``file_id``."""
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    ordered = order_streams(lines, ["file_id"], ["split_start", "place"])
    return ordered.frame.selectExpr("file_id", "seq AS line_no", "line_text")


def merge_part_files(lines: DataFrame) -> DataFrame:
    """Merge each folder's part files, in name order, into one logical file with one header."""
    parts = lines.selectExpr(
        "regexp_replace(file_id, '/[^/]*$', '') AS file_id",
        "if(line_no = 0, '', file_id) AS part",
        "line_no",
        "line_text",
    )
    ordered = order_streams(parts, ["file_id"], ["part", "line_no"])
    return ordered.frame.selectExpr("file_id", "seq AS line_no", "line_text")


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each data line into a ``status`` and, if it is ``ok``, typed values.

    The target is renamed to ``label``. A rejected line gets the first matching status:
    ``bad_header``, ``blank``, ``malformed``, ``bad_number`` or ``no_label``.
    """
    expected_header = text(",".join(map(_quote_field, layout.header)))
    valid_files = lines.where(
        f"line_no = 0 AND line_text = {expected_header}"
    ).selectExpr("file_id", "true AS _header_fits")
    fields = {
        name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(layout.header)
    }
    numeric = layout.features.numeric
    label = fields[layout.target]
    values = {name: _parse_number_sql(fields[name]) for name in numeric}
    values |= {name: fields[name] for name in layout.features.categorical} | {
        "label": label
    }
    parse_failed = [
        f"({fields[name]} != 'NaN' AND {values[name]} IS NULL)" for name in numeric
    ]
    status = f"""
        CASE WHEN _header_fits IS NULL THEN 'bad_header'
             WHEN line_text = '' THEN 'blank'
             WHEN fields IS NULL OR size(fields) != {len(layout.header)} THEN 'malformed'
             WHEN {" OR ".join(parse_failed) or "false"} THEN 'bad_number'
             WHEN {label} IS NULL THEN 'no_label'
             ELSE 'ok' END"""
    data_lines = _split_fields(lines.where("line_no != 0")).join(
        valid_files, "file_id", "left"
    )
    typed_exprs = [
        f"if(status = 'ok', {sql}, NULL) AS {quoted(name)}"
        for name, sql in values.items()
    ]
    return derive(data_lines, status=status).selectExpr(
        "file_id", "line_no", "line_text", "status", *typed_exprs
    )


def profile_columns(
    lines: DataFrame, inference: CsvInference = CsvInference()
) -> DataFrame:
    """Profile each file's columns and infer ``kind``: target, numeric, categorical or ignored."""
    split_lines = _split_fields(lines.where("line_text != ''"))
    columns = split_lines.where("line_no = 0").selectExpr(
        "file_id",
        "size(fields) AS width",
        f"{inference.target_position} AS target",
        "posexplode(fields) AS (column_idx, column_name)",
    )
    cells = split_lines.where("line_no != 0").selectExpr(
        "file_id", "size(fields) AS width", "posexplode(fields) AS (column_idx, field)"
    )
    column_keys = ["file_id", "width", "column_idx"]
    is_present = "field NOT IN ('', 'NaN')"
    counts = aggregate(
        aggregate(cells, [*column_keys, "field"], n="count(*)"),
        column_keys,
        n_present=f"sum(if({is_present}, n, 0))",
        n_missing=f"sum(if({is_present}, 0, n))",
        n_levels=f"count_if({is_present})",
        n_numbers=f"sum(nvl2({_parse_number_sql('field')}, n, 0))",
    )
    kind = f"""
        CASE WHEN column_idx = target THEN 'target'
             WHEN array_contains({array(map(text, inference.ignore), "string")}, column_name)
             THEN 'ignored'
             WHEN n_numbers < {inference.numeric_share} * n_present THEN 'categorical'
             ELSE 'numeric' END"""
    return columns.join(counts, column_keys, "left").selectExpr(
        "file_id",
        "column_idx",
        "column_name",
        f"{kind} AS kind",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_present", "n_missing", "n_levels")
        ),
    )


def build_file_layouts(profiles: DataFrame) -> DataFrame:
    """Aggregate `profile_columns` output to one row per file, with column positions by kind.

    ``columns`` and ``features`` hold the feature positions and names, numeric features first.
    """

    def collect_columns_sql(kind: str) -> str:
        column = f"if(kind = '{kind}', struct(column_idx, column_name), NULL)"
        return f"sort_array(collect_list({column}))"

    agg_exprs = {
        kind: collect_columns_sql(kind) for kind in ("target", "numeric", "categorical")
    }
    return aggregate(profiles, ["file_id"], width="count(*)", **agg_exprs).selectExpr(
        "file_id",
        "width",
        "get(target, 0).column_idx AS target",
        "size(numeric) AS n_numeric",
        "numeric.column_idx AS numeric",
        "categorical.column_idx AS categorical",
        "(numeric || categorical).column_idx AS columns",
        "(numeric || categorical).column_name AS features",
    )


def parse_packed_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse lines into ``label``, ``numbers`` and ``levels`` using `build_file_layouts` output.

    Empty and ``NaN`` fields are treated as missing. Statuses are those of `parse_lines`, plus
    ``no_target`` for files without the target column.
    """

    def field_sql(position: str) -> str:
        return f"nullif(nullif(get(fields, {position}), ''), 'NaN')"

    data_lines = lines.where("line_no != 0")
    positions = layouts.drop("columns", "features")
    parsed = derive(
        _split_fields(look_up(data_lines, positions, ["file_id"], "left")),
        label=field_sql("target"),
        numbers=f"transform(numeric, i -> {_parse_number_sql('get(fields, i)')})",
        levels=f"transform(categorical, i -> {field_sql('i')})",
    )
    parse_failed = f"zip_with(numeric, numbers, (i, n) -> n IS NULL AND {field_sql('i')} IS NOT NULL)"
    status = f"""
        CASE WHEN width IS NULL THEN 'bad_header'
             WHEN target IS NULL THEN 'no_target'
             WHEN line_text = '' THEN 'blank'
             WHEN fields IS NULL OR size(fields) != width THEN 'malformed'
             WHEN array_contains({parse_failed}, true) THEN 'bad_number'
             WHEN label IS NULL THEN 'no_label'
             ELSE 'ok' END"""
    return parsed.selectExpr(
        "file_id",
        "line_no",
        "line_text",
        f"{status} AS status",
        "label",
        "numbers",
        "levels",
    )


def export_csv(df: DataFrame, folder: str) -> str:
    """Write CSV files with headers, superseding the folder's previous export, and return the path.

    Null is written as an empty field and the empty string as two quotes.
    """
    options = _DIALECT | {"maxRecordsPerFile": _ROWS_PER_FILE}
    table = StoredTable(df.sparkSession, folder, file_format="csv", options=options)
    return table.replace(df).versions()[0].path


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest `export_csv` output in a folder, preserving values exactly."""
    # Spark reads any field matching nullValue as null, so use a sentinel that is not in the data.
    options = _DIALECT | {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return StoredTable(
        spark, folder, schema=schema, file_format="csv", options=options
    ).read()


def _split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the line's unquoted fields, or null if its quoting is malformed."""
    terminated = "concat(line_text, ',')"
    unquote = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields = f"""
        CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
             WHEN {terminated} RLIKE {text(_VALID_LINE_PATTERN)}
             THEN transform(regexp_extract_all({terminated}, {text(f"({_FIELD_PATTERN}),")}), f -> {unquote})
        END"""
    return derive(lines, fields=evaluate_once(fields))


def _parse_number_sql(field: str) -> str:
    """Return SQL that parses a field as a finite double, yielding null on failure."""
    return f"if({field} RLIKE {text(_NUMBER_PATTERN)}, {finite_or_null(f'try_cast({field} AS double)')}, NULL)"


def _quote_field(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if set(name) & set(',"') else name
