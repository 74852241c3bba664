"""DuckDB SQL that reproduces the final results of the exact queries in ``streams``."""

from tidemark.queries.shared_sql import (
    EMA_CTES,
    IMPUTED_VALUES_CTES,
    WINDOW_FEATURES_CTES,
    QUOTE_POINTS_CTES,
    QUOTED_DAYS_CTE,
    scale,
)

STREAM_DAILY_CLOSE = f"WITH {QUOTED_DAYS_CTE} FROM quoted_days"

STREAM_INDICATORS = f"""
WITH RECURSIVE arrivals AS (
    SELECT *, quoted_at < max(quoted_at) OVER (PARTITION BY series_id ORDER BY received_at, quote_id) AS late
    FROM (SELECT DISTINCT * FROM quotes WHERE quoted_at IS NOT NULL AND isfinite(price))
),
points AS (
    SELECT quote_id, price AS x, series_id AS s,
        row_number() OVER (PARTITION BY series_id ORDER BY received_at, quote_id) AS t
    FROM arrivals WHERE NOT late
), {WINDOW_FEATURES_CTES}, {EMA_CTES}
SELECT quote_id, series_id, quoted_at, price AS x, late, macd, macd_signal, rsi_14, bb_upper, bb_lower
FROM arrivals LEFT JOIN framed USING (quote_id) LEFT JOIN averaged USING (s, t)
"""

STREAM_SCALER_STATS = f"""
WITH {IMPUTED_VALUES_CTES}
SELECT feature, count(*) AS n, n - count(own) AS n_missing, avg(coalesce(own, 0)) AS mean,
    {scale("coalesce(own, 0)")} AS scale
FROM cells WHERE split = 'train' GROUP BY feature
"""

INCREMENTAL_FEATURE_UPSERT = f"""
WITH RECURSIVE {QUOTE_POINTS_CTES}, {WINDOW_FEATURES_CTES}, {EMA_CTES}
SELECT quote_id, series_id, quoted_at, x, lag_1, roll_mean_5, rsi_14, macd, streak
FROM framed JOIN averaged USING (s, t)
"""
