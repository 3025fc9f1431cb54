"""Reference SQL for `gapwise.queries.prediction`."""


def _metrics_ctes(preceding_rows: str) -> str:
    """Build CTEs defining ``metrics`` over each logged row and the ``preceding_rows`` before it."""
    return f"""
logged AS (
    SELECT *, label IS NOT NULL AND predicted IS NOT NULL AS scored,
        row_number() OVER (PARTITION BY stream_id, model_name ORDER BY event_ts, prediction_id) - 1
            AS seq
    FROM (SELECT DISTINCT * FROM prediction_log)),
per_class AS (
    SELECT prediction_id, stream_id, model_name, seq,
        count(*) FILTER (scored) OVER w AS n, count(*) FILTER (label = predicted) OVER w AS hits,
        count(*) FILTER (scored AND label = class) OVER w
            * count(*) FILTER (scored AND predicted = class) OVER w AS chance
    FROM logged
    JOIN (SELECT DISTINCT stream_id, model_name, label AS class FROM logged)
        USING (stream_id, model_name)
    WINDOW w AS (PARTITION BY stream_id, model_name, class ORDER BY seq ROWS {preceding_rows} PRECEDING)),
metrics AS (
    SELECT prediction_id, stream_id, model_name, seq, n AS n_scored,
        coalesce(hits / nullif(n, 0), 0) AS accuracy,
        coalesce((n * hits - sum(chance)) / nullif(n * n - sum(chance), 0), 0) AS kappa
    FROM per_class GROUP BY prediction_id, stream_id, model_name, seq, n, hits)"""


RUNNING_METRICS = f"""
WITH {_metrics_ctes("UNBOUNDED")}
SELECT * FROM metrics"""

WINDOWED_METRICS = f"""
WITH {_metrics_ctes("199")}
SELECT stream_id, model_name, seq AS step, n_scored::INTEGER AS n_scored, accuracy, kappa
FROM metrics WHERE seq % 10 = 0"""
