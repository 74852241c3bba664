"""DuckDB SQL equivalents of the ``indicators`` queries."""

from tidemark.queries.shared_sql import (
    EMA_CTES,
    CLOSE_POINTS_CTES,
    WINDOW_FEATURES_CTES,
    QUOTE_POINTS_CTES,
)

_QUOTE_COLUMNS = "quote_id, series_id, quoted_at, x"
_SELECT_WINDOW_FEATURES = (
    f"WITH {QUOTE_POINTS_CTES}, {WINDOW_FEATURES_CTES} SELECT {_QUOTE_COLUMNS}"
)

SERIES_HEAD = f"WITH {QUOTE_POINTS_CTES} SELECT {_QUOTE_COLUMNS}, (t - 1)::INT AS row_index FROM points WHERE t <= 5"

FILL_QUOTE_GAPS = f"""
WITH {QUOTE_POINTS_CTES}
SELECT {_QUOTE_COLUMNS}, last_value(x IGNORE NULLS) OVER (PARTITION BY s ORDER BY t) AS "forward",
    last_value(x IGNORE NULLS) OVER (PARTITION BY s ORDER BY t DESC) AS "backward",
    coalesce("forward", "backward", 0) AS filled
FROM points
"""

LAG_FEATURES = f"{_SELECT_WINDOW_FEATURES}, lag_1, lag_2, lag_5 FROM framed"

ROLLING_STATS = f"{_SELECT_WINDOW_FEATURES}, roll_mean_3, roll_std_3, roll_mean_5, roll_std_5 FROM framed"

LOG_DIFF = f"{_SELECT_WINDOW_FEATURES}, diff, log_diff FROM framed"

RATE_OF_CHANGE = f"{_SELECT_WINDOW_FEATURES}, return_1, roc_5, roc_21 FROM framed"

RSI = f"{_SELECT_WINDOW_FEATURES}, rsi_14 FROM framed"

BOLLINGER_BANDS = f"{_SELECT_WINDOW_FEATURES}, bb_upper, bb_lower, bb_width FROM framed"

VOLATILITY = f"""
{_SELECT_WINDOW_FEATURES}, volatility_5d, volatility_21d, volatility_63d, vol_ratio_5_21, vol_ratio_21_63 FROM framed
"""

ROLLING_ZSCORE = (
    f"{_SELECT_WINDOW_FEATURES}, zscore_5d, zscore_21d, zscore_63d FROM framed"
)

MOMENTUM_STREAKS = (
    f"{_SELECT_WINDOW_FEATURES}, direction, streak, up_days, down_days FROM framed"
)

CENTERED_MOVING_AVERAGE = f"""
WITH {QUOTE_POINTS_CTES}
SELECT {_QUOTE_COLUMNS}, (count(x) OVER w)::INT AS n_values, CASE WHEN n_values >= 183 THEN avg(x) OVER w END AS moving_average
FROM points WINDOW w AS (PARTITION BY s ORDER BY t ROWS BETWEEN 130 PRECEDING AND 130 FOLLOWING)
"""

MACD = f"""
WITH RECURSIVE {QUOTE_POINTS_CTES}, {EMA_CTES}
SELECT {_QUOTE_COLUMNS}, ema_12, ema_26, macd, macd_signal FROM points JOIN averaged USING (s, t)
"""

INDICATOR_SNAPSHOT = f"""
WITH RECURSIVE {QUOTE_POINTS_CTES}, {WINDOW_FEATURES_CTES}, {EMA_CTES}
SELECT series_id, quote_id, quoted_at, x, rsi_14, macd, macd_signal, bb_upper, bb_lower, volatility_21d, zscore_21d,
    CASE WHEN x > bb_upper THEN 'above' WHEN x < bb_lower THEN 'below' WHEN x <= bb_upper THEN 'inside' END AS band_side
FROM framed JOIN averaged USING (s, t) WHERE x IS NOT NULL QUALIFY t = max(t) OVER (PARTITION BY s)
"""

DAILY_CLOSE = f"WITH {CLOSE_POINTS_CTES} SELECT series_id, dates, n_quotes, x AS close FROM points"

DAILY_TECHNICAL_INDICATORS = f"""
WITH RECURSIVE {CLOSE_POINTS_CTES}, {WINDOW_FEATURES_CTES}, {EMA_CTES}
SELECT series_id, dates, x AS close, rsi_14, macd, macd_signal, bb_upper, bb_lower, bb_width, roc_5, roc_21
FROM framed JOIN averaged USING (s, t)
"""

REVENUE_INDICATORS = f"""
WITH revenue AS (
    SELECT l_returnflag AS s, l_shipdate::DATE AS dates, sum(l_extendedprice::VARCHAR::DECIMAL(28, 2))::DOUBLE AS x
    FROM lineitem WHERE l_returnflag IS NOT NULL AND isfinite(l_extendedprice) AND isodow(l_shipdate) <= 5 GROUP BY ALL
),
points AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY dates) AS t FROM revenue), {WINDOW_FEATURES_CTES}
SELECT s AS series, dates, x AS revenue, rsi_14, bb_upper, bb_lower, volatility_21d, zscore_21d FROM framed
"""
