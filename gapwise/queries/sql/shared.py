"""Common table expressions (CTEs) shared by the reference queries."""

FEATURE_NAMES = "['x', 'y', 'mass', 'tilt', 'pores', 'color', 'shape', 'maker']"

_FINITE_COLUMNS = """
    CASE WHEN isfinite(x) THEN x END AS x, CASE WHEN isfinite(y) THEN y END AS y,
    CASE WHEN isfinite(mass) THEN mass END AS mass,
    CASE WHEN isfinite(tilt) THEN tilt END AS tilt"""

_UNPIVOT_COLUMNS = f"""
    unnest(range(8))::INTEGER AS feature_idx, unnest({FEATURE_NAMES}) AS feature,
    unnest([x, y, mass, tilt, pores]::DOUBLE[]) AS num,
    unnest([NULL, NULL, NULL, NULL, NULL, color, shape, maker]) AS cat"""

RECORDS_CTES = f"""
records AS (SELECT DISTINCT * REPLACE ({_FINITE_COLUMNS}) FROM instances),
provided AS (SELECT * REPLACE ({_FINITE_COLUMNS}) FROM true_values),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY event_ts, record_id) - 1 AS seq
    FROM records WHERE label IS NOT NULL),
all_cells AS (
    SELECT *, num IS NULL AND cat IS NULL AS gap
    FROM (SELECT record_id, stream_id, label, {_UNPIVOT_COLUMNS} FROM records)),
cells AS (SELECT all_cells.*, seq FROM all_cells JOIN ordered USING (record_id)),
true_cells AS (SELECT record_id, {_UNPIVOT_COLUMNS} FROM provided)"""

SAMPLES_CTES = """
samples AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY event_ts, sample_id) - 1 AS seq
    FROM (SELECT DISTINCT * FROM sparse_records WHERE label IS NOT NULL)),
mentions AS (
    SELECT sample_id, dataset_id, seq, label, place, entry.feature, entry.reading
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM samples)
    WHERE entry.feature IS NOT NULL),
positions AS (
    SELECT dataset_id, feature, count(*) OVER (PARTITION BY dataset_id) AS n_features,
        (row_number() OVER (PARTITION BY dataset_id ORDER BY min([seq, place])) - 1)::INTEGER
            AS feature_idx
    FROM mentions GROUP BY dataset_id, feature),
readings AS (
    SELECT sample_id, dataset_id, label, feature, reading AS num, NULL::VARCHAR AS cat
    FROM mentions
    QUALIFY place = max(place) OVER (PARTITION BY sample_id, feature) AND isfinite(reading))"""

MERIT = "CASE WHEN cost > 0 THEN aed / cost::DOUBLE ELSE aed END"


def minmax_scale_sql(relation: str, window_spec: str) -> str:
    """Build a subquery that min-max scales the ``num`` column over ``window_spec``."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN max(num) OVER w > min(num) OVER w
             THEN (num - min(num) OVER w) / (max(num) OVER w - min(num) OVER w)
             WHEN num IS NOT NULL THEN 0 END AS num)
    FROM {relation} WINDOW w AS ({window_spec}))"""


def scores(relation: str, group_keys: str) -> str:
    """Build CTEs defining ``scores``: each group's class separation, summed over class pairs."""
    return f"""
scored_cells AS (SELECT {group_keys}, label, num, cat FROM {relation}),
means AS (
    SELECT {group_keys}, label, avg(num) AS mean FROM scored_cells WHERE num IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT {group_keys}, label, cat, count(*) / sum(count(*)) OVER (PARTITION BY {group_keys}, label) AS share
    FROM scored_cells WHERE cat IS NOT NULL GROUP BY {group_keys}, label, cat),
level_gaps AS (
    SELECT {group_keys}, least(own.label, other.label) AS a, greatest(own.label, other.label) AS b, cat,
        abs(sum(share * ((own.label < other.label)::INT - (own.label > other.label)::INT))) AS gap
    FROM shares own JOIN (SELECT DISTINCT {group_keys}, label FROM shares) other USING ({group_keys})
    GROUP BY ALL),
scores AS (
    SELECT {group_keys}, count(DISTINCT a.label)::INTEGER AS n_classes,
        sqrt(sum(pow(a.mean - b.mean, 2)) / 2) AS aed
    FROM means a JOIN means b USING ({group_keys}) GROUP BY ALL
    UNION ALL
    SELECT {group_keys}, count(DISTINCT a)::INTEGER, sum(distance)
    FROM (SELECT {group_keys}, a, b, avg(gap) AS distance FROM level_gaps GROUP BY ALL) GROUP BY ALL)"""
