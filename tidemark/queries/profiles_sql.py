"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``profiles``."""

from tidemark.queries.shared_sql import RAW_DAYS_CTES, VALUES, pearson_sql, scale

_UNPIVOTED_CTES = f"""{RAW_DAYS_CTES},
cells AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM raw_days UNPIVOT INCLUDE NULLS (raw FOR feature IN ({VALUES})) WHERE split = 'train' OR feature <> 'to_predict'
),
inputs AS (FROM cells WHERE feature <> 'to_predict')"""

_STATISTICS = """
    avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) WHEN count(x) > 1 THEN 0 END AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max"""

_CORRELATIONS = f"""
    a.feature AS col_a, b.feature AS col_b, count(a.x + b.x) AS n, {pearson_sql("a.x", "b.x")} AS r
FROM cells a JOIN cells b USING (split, series_id, row_id) WHERE split = 'train' GROUP BY ALL"""

_IS_HIGH_CORRELATION = "round(abs(r), 9) > 0.9 AND round(abs(r), 9) < 1"

NULL_COUNTS = f"""
WITH {_UNPIVOTED_CTES},
counts AS (
    SELECT split, feature, count(*) FILTER (raw IS NULL OR isnan(raw)) AS n_missing,
        count(*) FILTER (isinf(raw)) AS n_infinite, count(*) AS n_rows
    FROM cells GROUP BY ALL
)
SELECT *, (count(*) OVER w)::INT AS n_columns, (sum(n_missing) OVER w)::BIGINT AS total_missing
FROM counts WINDOW w AS (PARTITION BY split)
"""

DESCRIBE_COLUMNS = f"WITH {_UNPIVOTED_CTES} SELECT split, feature, count(x) AS n, {_STATISTICS} FROM inputs GROUP BY ALL"

DISTINCT_COUNTS = f"""
WITH {_UNPIVOTED_CTES}
SELECT feature, lower(column_type) AS column_type,
    count(DISTINCT raw) FILTER (split = 'train' AND NOT isnan(raw)) AS train_distinct,
    count(DISTINCT raw) FILTER (split = 'test' AND NOT isnan(raw)) AS test_distinct
FROM inputs JOIN (DESCRIBE train_days) ON column_name = feature GROUP BY ALL
"""

DESCRIBE_SERIES = f"""
SELECT series_id, count(*) AS n_quotes, count(x) AS n, count(DISTINCT x) AS n_distinct, {_STATISTICS}
FROM (SELECT DISTINCT quote_id, series_id, CASE WHEN isfinite(price) THEN price END AS x FROM quotes) GROUP BY ALL
"""

TRAIN_TEST_SHIFT = f"""
WITH {_UNPIVOTED_CTES},
trained AS (
    SELECT feature, avg(x) AS train_mean, {scale("x")} AS scale, min(x) AS low, max(x) AS high
    FROM inputs WHERE split = 'train' GROUP BY ALL
),
tested AS (
    SELECT feature, avg(x) AS test_mean, avg((x < low OR x > high)::INT) AS outside_share
    FROM inputs JOIN trained USING (feature) WHERE split = 'test' GROUP BY ALL
)
SELECT feature, nullif(trim(split_part(line_text, ',', 1), ' '), '') AS label,
    nullif(trim(split_part(line_text, ',', 2), ' '), '') AS description,
    train_mean, test_mean, (test_mean - train_mean) / scale AS shift, outside_share
FROM trained LEFT JOIN tested USING (feature) LEFT JOIN column_notes ON feature = 'features_' || (line_no - 1)
"""

CALENDAR_GAPS = f"""
WITH {RAW_DAYS_CTES},
present AS (SELECT DISTINCT series_id, dates FROM raw_days WHERE isodow(dates) <= 5),
steps AS (SELECT *, lead(dates) OVER (PARTITION BY series_id ORDER BY dates) AS following_day FROM present),
absent AS (SELECT *, unnest(generate_series(dates + 1, following_day - 1, INTERVAL 1 DAY))::DATE AS missed FROM steps)
SELECT series_id, min(missed) AS gap_start, max(missed) AS gap_end, count(*)::INT AS missing_days
FROM absent WHERE isodow(missed) <= 5 GROUP BY series_id, dates
"""

CORRELATION_MATRIX = f"WITH {_UNPIVOTED_CTES} SELECT {_CORRELATIONS}"

HIGH_CORRELATION_PAIRS = f"WITH {_UNPIVOTED_CTES} FROM (SELECT series_id, {_CORRELATIONS}) WHERE {_IS_HIGH_CORRELATION}"

PRUNE_CORRELATED = f"""
WITH {_UNPIVOTED_CTES}, matrix AS (SELECT {_CORRELATIONS})
SELECT col_a AS feature, (count(*) FILTER ({_IS_HIGH_CORRELATION}))::INT AS partners, partners > 0 AS dropped,
    count(*) FILTER ({_IS_HIGH_CORRELATION} AND try_cast(col_b[10:] AS INT) < try_cast(col_a[10:] AS INT)) > 0 AS dropped_keep_first
FROM matrix WHERE col_a <> 'to_predict' GROUP BY col_a
"""
