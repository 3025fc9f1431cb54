"""Reference SQL for `gapwise.queries.selection`."""

from gapwise.queries.sql.shared import MERIT, RECORDS_CTES, minmax_scale_sql, scores

_MERITS_CTES = f"""
{RECORDS_CTES},
windows AS (
    SELECT stream_id, unnest(range(seq + 1, seq + 101)) AS seq, feature, label, num, cat
    FROM {minmax_scale_sql("cells", "PARTITION BY stream_id, feature ORDER BY seq")} WHERE NOT gap),
{scores("windows", "stream_id, seq, feature")},
merits AS (
    SELECT record_id, feature, feature_idx, stream_id, seq, gap, aed, {MERIT} AS merit,
        coalesce(cost, 1) AS price,
        row_number() OVER (
            PARTITION BY record_id ORDER BY round(merit, 9) DESC, feature_idx)::INTEGER AS place,
        row_number() OVER (
            PARTITION BY record_id, gap ORDER BY round(merit, 9) DESC, feature_idx)::INTEGER AS pick
    FROM cells JOIN scores USING (stream_id, seq, feature) LEFT JOIN feature_prices USING (feature))
"""

SLIDING_MERITS = f"""
WITH {_MERITS_CTES}
SELECT record_id, feature, stream_id, seq, aed, merit FROM merits"""

RECORD_QUALITY = f"""
WITH {_MERITS_CTES}
SELECT record_id, cells.stream_id, count(*) FILTER (NOT cells.gap)::INTEGER AS n_known,
    count(merit)::INTEGER AS n_scored, coalesce(avg(merit), 0) AS quality
FROM cells LEFT JOIN (SELECT * FROM merits WHERE NOT gap) USING (record_id, feature)
GROUP BY ALL"""

K_BEST_SELECTION = f"""
WITH {_MERITS_CTES}
SELECT record_id, feature, stream_id, pick, merit FROM merits WHERE gap AND pick <= 2"""

K_GLOBAL_BEST_SELECTION = f"""
WITH {_MERITS_CTES}
SELECT record_id, feature, stream_id, pick, merit, place FROM merits WHERE gap AND place <= 2"""

K_MAX_MEAN_SELECTION = f"""
WITH {_MERITS_CTES}
SELECT record_id, feature, stream_id, pick, merit,
    coalesce(avg(merit) OVER (
        PARTITION BY record_id ORDER BY gap, pick
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mean_before
FROM merits
QUALIFY gap AND pick <= 2 AND round(merit, 9) > round(mean_before, 9)"""

REQUESTS = f"""
WITH {_MERITS_CTES}
SELECT record_id, stream_id, seq, list(feature ORDER BY pick) FILTER (gap) AS features,
    (sum(price) FILTER (gap))::DOUBLE AS total_cost,
    coalesce(avg(merit) FILTER (NOT gap), 0) AS quality_before, avg(merit) AS quality_after,
    quality_after - quality_before AS gain
FROM merits WHERE NOT gap OR pick <= 2
GROUP BY record_id, stream_id, seq HAVING bool_or(gap)"""

MERIT_SNAPSHOTS = f"""
WITH {_MERITS_CTES},
steps AS (
    SELECT stream_id, seq AS step, feature,
        max(seq) FILTER (gap) OVER (PARTITION BY stream_id ORDER BY seq) AS source_seq
    FROM cells QUALIFY seq % 10 = 0)
SELECT steps.*, coalesce(merit, 0) AS merit
FROM steps
LEFT JOIN (SELECT stream_id, seq AS source_seq, feature, merit FROM merits)
    USING (stream_id, source_seq, feature)"""
