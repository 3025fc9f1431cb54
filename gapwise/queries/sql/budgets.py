"""Reference SQL for `gapwise.queries.budgets`."""

_ENTRIES_CTE = """
entries AS (
    SELECT entry_id, stream_id, gain, cost, coalesce(isfinite(gain) AND cost >= 0, false) AS asks,
        if(budget_rate >= 0, budget_rate, 1) AS rate,
        row_number() OVER (PARTITION BY stream_id ORDER BY event_ts, entry_id) - 1 AS seq
    FROM (SELECT DISTINCT * FROM request_log) LEFT JOIN stream_settings USING (stream_id))"""

LEDGER = f"""
WITH {_ENTRIES_CTE},
totals AS (
    SELECT *, (seq + 1) * rate AS earned,
        sum(if(asks, cost, 0)) OVER (PARTITION BY stream_id ORDER BY seq) AS paid
    FROM entries)
SELECT entry_id, stream_id, seq, earned::DOUBLE AS received, paid::DOUBLE AS spent,
    (earned - paid)::DOUBLE AS balance
FROM totals"""

TOP_QUINTILE_GAINS = f"""
WITH {_ENTRIES_CTE},
recent AS (
    SELECT *, list_sort(list(gain) OVER w) AS gains, quantile_cont(gain, 0.8) OVER w AS quantile
    FROM entries WHERE asks WINDOW w AS (PARTITION BY stream_id ORDER BY seq ROWS 99 PRECEDING))
SELECT entry_id, stream_id, seq, len(gains)::INTEGER AS n_gains,
    CASE WHEN n_gains > 1 THEN quantile END AS cutoff,
    n_gains > 1 AND gain >= gains[n_gains - (n_gains - 1) // 5] AS passed
FROM recent"""
