"""Reference SQL for `gapwise.queries.preparation`."""

from gapwise.queries.sql.shared import RECORDS_CTES, SAMPLES_CTES

EXPORTED_RECORDS = f"""
WITH {RECORDS_CTES}
SELECT record_id, stream_id,
    row_number() OVER (PARTITION BY stream_id ORDER BY event_ts, record_id) - 1 AS seq,
    label, x, y, mass, tilt, pores, color, shape, maker
FROM records"""

FLATTENED_SAMPLES = f"""
WITH {SAMPLES_CTES}
SELECT sample_id, dataset_id, seq, label,
    coalesce(list(num ORDER BY feature_idx) FILTER (feature_idx IS NOT NULL), []) AS readings
FROM samples
LEFT JOIN positions USING (dataset_id)
LEFT JOIN (SELECT sample_id, feature, num FROM readings) USING (sample_id, feature)
GROUP BY sample_id, dataset_id, seq, label"""

SCHEDULED_COSTS = f"""
WITH {SAMPLES_CTES}
SELECT dataset_id, feature, feature_idx, 1::DOUBLE AS cost_equal,
    (feature_idx + 1)::DOUBLE AS cost_increasing,
    (n_features - feature_idx)::DOUBLE AS cost_decreasing
FROM positions"""

ORDERED_CELLS = f"""
WITH {RECORDS_CTES}
SELECT record_id, feature, stream_id, seq, label, feature_idx, num, cat FROM cells"""

FIRST_RECORDS = f"""
WITH {RECORDS_CTES}
SELECT record_id, row_number() OVER (ORDER BY event_ts, record_id) - 1 AS seq, stream_id, label
FROM records QUALIFY seq < 5000"""

SWITCHED_LABELS = f"""
WITH {RECORDS_CTES}
SELECT record_id, seq, if(seq < n // 2, 'x', 'color') AS driver,
    if(seq < n // 2, x > 0.5, color = 'red')::INTEGER AS label
FROM (
    SELECT *, row_number() OVER (ORDER BY ready_ts, record_id) - 1 AS seq, count(*) OVER () AS n
    FROM provided)"""

MISSING_AND_KNOWN = f"""
WITH {RECORDS_CTES}
SELECT record_id, stream_id,
    coalesce(list(feature ORDER BY feature_idx) FILTER (gap), []) AS missing,
    coalesce(list(feature ORDER BY feature_idx) FILTER (NOT gap), []) AS known,
    NOT bool_or(gap) AS complete
FROM all_cells GROUP BY record_id, stream_id"""

PROVIDER_COVERAGE = f"""
WITH {RECORDS_CTES}
SELECT record_id, stream_id, count(t.feature_idx) > 0 AS has_truth,
    count(*) FILTER (gap)::INTEGER AS n_missing,
    count(*) FILTER (gap AND (t.num IS NOT NULL OR t.cat IS NOT NULL))::INTEGER AS n_buyable,
    count(*) FILTER (o.num != t.num OR o.cat != t.cat)::INTEGER AS n_conflicts
FROM all_cells o LEFT JOIN true_cells t USING (record_id, feature)
GROUP BY record_id, stream_id"""

_NUMERIC = ("x", "y", "mass", "tilt", "pores")
_OBSERVED_COLUMNS = ", ".join(
    f"max(observed) FILTER (feature = '{name}') AS {name}" for name in _NUMERIC
)
_TRUTH_COLUMNS = ", ".join(
    f"max(truth) FILTER (feature = '{name}') AS true_{name}" for name in _NUMERIC
)

SCALED_RECORDS = f"""
WITH {RECORDS_CTES},
ranged AS (
    SELECT o.*, min(o.num) OVER w AS low, nullif(max(o.num) OVER w - low, 0) AS span,
        coalesce((o.num - low) / span, abs(o.num * 0)) AS observed,
        coalesce((t.num - low) / span, abs(t.num * 0)) AS truth
    FROM cells o LEFT JOIN true_cells t USING (record_id, feature)
    WINDOW w AS (PARTITION BY stream_id, feature ORDER BY seq))
SELECT record_id, stream_id, seq, {_OBSERVED_COLUMNS}, {_TRUTH_COLUMNS},
    max(cat) FILTER (feature = 'color') AS color, max(cat) FILTER (feature = 'shape') AS shape,
    max(cat) FILTER (feature = 'maker') AS maker
FROM ranged GROUP BY ALL"""

IMPUTED_RECORDS = f"""
WITH {RECORDS_CTES},
imputed AS (
    SELECT *, coalesce(num, avg(num) OVER w) AS observed
    FROM cells WINDOW w AS (PARTITION BY stream_id, feature ORDER BY seq))
SELECT record_id, stream_id, seq, {_OBSERVED_COLUMNS}, count(observed) FILTER (gap)::INTEGER AS n_imputed
FROM imputed GROUP BY ALL"""
