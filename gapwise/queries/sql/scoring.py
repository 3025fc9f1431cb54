"""Reference SQL for `gapwise.queries.scoring`."""

from gapwise.queries.sql.shared import (
    MERIT,
    RECORDS_CTES,
    SAMPLES_CTES,
    minmax_scale_sql,
    scores,
)

_STREAM_FEATURE_KEYS = "stream_id, feature_idx, feature"
_READING_SCORES = scores(
    minmax_scale_sql("readings", "PARTITION BY dataset_id, feature"),
    "dataset_id, feature",
)

CLASS_MEANS = f"""
WITH {RECORDS_CTES}
SELECT stream_id, feature, label, count(*) AS n_values, avg(num) AS mean_value
FROM cells WHERE num IS NOT NULL GROUP BY ALL"""

CLASS_FREQUENCIES = f"""
WITH {RECORDS_CTES}
SELECT feature, label, cat, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY feature, label) AS frequency
FROM cells WHERE cat IS NOT NULL GROUP BY feature, label, cat"""

NUMERIC_SEPARATION = f"""
WITH {RECORDS_CTES}, {scores("cells WHERE num IS NOT NULL", "stream_id, feature")}
SELECT * FROM scores"""

CATEGORICAL_SEPARATION = f"""
WITH {RECORDS_CTES}, {scores("cells WHERE cat IS NOT NULL", "stream_id, feature")}
SELECT * FROM scores"""

TABLE_MERITS = f"""
WITH {RECORDS_CTES}, {scores(minmax_scale_sql("cells", "PARTITION BY feature"), "feature_idx, feature")}
SELECT feature, if(feature_idx < 5, 'numeric', 'categorical') AS kind, aed,
    coalesce(cost, 1)::DOUBLE AS cost, {MERIT} AS merit
FROM scores LEFT JOIN feature_prices USING (feature)"""

RANKED_MERITS = f"""
WITH {RECORDS_CTES}, {scores(minmax_scale_sql("cells", "PARTITION BY stream_id, feature"), _STREAM_FEATURE_KEYS)}
SELECT stream_id, feature, {MERIT} AS merit,
    row_number() OVER (PARTITION BY stream_id ORDER BY round(merit, 9) DESC, feature_idx)::INTEGER
        AS place
FROM scores LEFT JOIN feature_prices USING (feature)"""

INFORMATION_GAIN = f"""
WITH {RECORDS_CTES},
branched AS (
    SELECT stream_id, feature, label, entropy(label) OVER w AS bits_before,
        coalesce(cat, (num > quantile_disc(num, 0.5) OVER w)::VARCHAR) AS branch
    FROM cells WHERE NOT gap WINDOW w AS (PARTITION BY stream_id, feature)),
branches AS (
    SELECT stream_id, feature, branch, count(*) AS n, max(bits_before) - entropy(label) AS removed
    FROM branched GROUP BY ALL),
gains AS (SELECT stream_id, feature, sum(n * removed) / sum(n) AS aed FROM branches GROUP BY ALL)
SELECT stream_id, feature, aed AS score, {MERIT} AS merit
FROM gains LEFT JOIN feature_prices USING (feature)"""

VECTOR_MERITS = f"""
WITH elements AS (
    SELECT * FROM (
        SELECT label, (generate_subscripts(embedding, 1) - 1)::INTEGER AS feature_idx,
            unnest(embedding)::DOUBLE AS num, NULL::VARCHAR AS cat
        FROM embeddings)
    WHERE label IS NOT NULL AND isfinite(num)),
{scores(minmax_scale_sql("elements", "PARTITION BY feature_idx"), "feature_idx")}
SELECT *, row_number() OVER (ORDER BY round(aed, 9) DESC, feature_idx)::INTEGER AS place
FROM scores"""

MERITS_BY_SCHEDULE = f"""
WITH {SAMPLES_CTES}, {_READING_SCORES},
priced AS (
    SELECT *, unnest(['equal', 'increasing', 'decreasing']) AS cost_strategy,
        unnest([1, feature_idx + 1, n_features - feature_idx])::DOUBLE AS cost
    FROM scores JOIN positions USING (dataset_id, feature))
SELECT dataset_id, cost_strategy, feature, aed, cost, aed / cost AS merit,
    row_number() OVER (
        PARTITION BY dataset_id, cost_strategy ORDER BY round(merit, 9) DESC, feature_idx
    )::INTEGER AS place
FROM priced"""

BEST_MISSING_READINGS = f"""
WITH {SAMPLES_CTES}, {_READING_SCORES},
merits AS (
    SELECT dataset_id, feature, feature_idx, {MERIT} AS merit
    FROM scores JOIN positions USING (dataset_id, feature) LEFT JOIN feature_prices USING (feature))
SELECT sample_id, feature, dataset_id,
    row_number() OVER (PARTITION BY sample_id ORDER BY round(merit, 9) DESC, feature_idx)::INTEGER
        AS pick,
    merit
FROM samples JOIN merits USING (dataset_id) ANTI JOIN readings USING (sample_id, feature)
QUALIFY pick <= 2"""
