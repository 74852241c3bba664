"""Common table expressions shared by the DuckDB versions of the queries.

These are reference implementations for checking the Spark results, so they favor simplicity over scalability.
The indicator expressions read ``points``, which has a value ``x``, a series key ``s`` and a 1-based row number ``t``.
"""

VALUES = "COLUMNS('^(features_[0-9]+|to_predict)$')"
INPUT_COLUMNS_SQL = "COLUMNS('^features_[0-9]+$')"

QUOTE_POINTS_CTES = """
timed AS (
    SELECT DISTINCT quote_id, series_id, quoted_at, CASE WHEN isfinite(price) THEN price END AS x
    FROM quotes WHERE quoted_at IS NOT NULL
),
points AS (
    SELECT *, series_id AS s, row_number() OVER (PARTITION BY series_id ORDER BY quoted_at, quote_id) AS t FROM timed
)"""

QUOTED_DAYS_CTE = """
quoted_days AS (
    SELECT series_id, quoted_at::DATE AS dates, count(DISTINCT quote_id) AS n_quotes,
        last(price ORDER BY quoted_at, quote_id) AS close, max(quoted_at) AS closed_at
    FROM quotes WHERE isfinite(price) AND isodow(quoted_at) <= 5 GROUP BY ALL
)"""

CLOSE_POINTS_CTES = f"""{QUOTED_DAYS_CTE},
every_day AS (
    SELECT series_id, unnest(generate_series(min(dates), max(dates), INTERVAL 1 DAY))::DATE AS dates
    FROM quoted_days GROUP BY series_id
),
points AS (
    SELECT series_id, dates, coalesce(n_quotes, 0) AS n_quotes, last_value(close IGNORE NULLS) OVER w AS x,
        series_id AS s, row_number() OVER w AS t
    FROM every_day LEFT JOIN quoted_days USING (series_id, dates) WHERE isodow(dates) <= 5
    WINDOW w AS (PARTITION BY series_id ORDER BY dates)
)"""

RAW_DAYS_CTES = rf"""
raw_days AS (SELECT 'train' AS split, * FROM train_days UNION ALL BY NAME SELECT 'test' AS split, * FROM test_days),
finite_days AS (
    SELECT split, row_id, series_id, dates, CASE WHEN isfinite({VALUES}) THEN {VALUES} END AS '\1' FROM raw_days
)"""

DAYS_CTES = f"""{RAW_DAYS_CTES},
distinct_days AS (SELECT min(row_id) AS row_id, count(*) AS copies, * EXCLUDE (row_id) FROM finite_days GROUP BY ALL),
days AS (
    SELECT * EXCLUDE (copies), row_number() OVER (PARTITION BY split, series_id ORDER BY dates, row_id) AS t
    FROM distinct_days WHERE dates IS NOT NULL
),
train AS (FROM days WHERE split = 'train')"""

IMPUTED_VALUES_CTES = f"""{DAYS_CTES},
cells AS (FROM days UNPIVOT INCLUDE NULLS (own FOR feature IN ({VALUES}))),
filled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY split, series_id, feature ORDER BY t) AS earlier,
        last_value(own IGNORE NULLS) OVER (PARTITION BY split, series_id, feature ORDER BY t DESC) AS later,
        coalesce(earlier, later, 0) AS x
    FROM cells
)"""


def _cyclical_encoding_sql(name: str, expr: str, period: int) -> str:
    return ", ".join(
        f"round({func}(2 * pi() * ({expr}) / {period}), 12) AS {name}_{func}"
        for func in ("sin", "cos")
    )


def _row_number_in_period_sql(period: str) -> str:
    return f"row_number() OVER (PARTITION BY split, series_id, date_trunc('{period}', dates) ORDER BY t)::INT"


TIME_COLUMNS = f"""
    year(dates)::INT AS year,
    (day(dates) = 1)::INT AS is_month_start,
    (day(dates + 1) = 1)::INT AS is_month_end,
    (quarter(dates - 1) <> quarter(dates))::INT AS is_quarter_start,
    (quarter(dates + 1) <> quarter(dates))::INT AS is_quarter_end,
    {_row_number_in_period_sql("year")} AS fin_day_of_year,
    {_cyclical_encoding_sql("weekday", "isodow(dates) - 1", 5)},
    {_cyclical_encoding_sql("day", "day(dates)", 21)},
    {_cyclical_encoding_sql("fin_day_of_year", "fin_day_of_year", 260)},
    {_cyclical_encoding_sql("week", "week(dates)", 52)},
    {_cyclical_encoding_sql("month", "month(dates)", 12)},
    {_cyclical_encoding_sql("quarter", "quarter(dates)", 4)}"""

CALENDAR_COLUMNS = f"""
    day(dates)::INT AS day_of_month,
    {_row_number_in_period_sql("month")} AS trading_day_of_month,
    (trading_day_of_month <= 5)::INT AS is_first_week,
    (trading_day_of_month >= 16)::INT AS is_last_week,
    (isodow(dates) = 1)::INT AS is_monday,
    (isodow(dates) = 5)::INT AS is_friday,
    (month(dates) = 1)::INT AS is_january,
    (month(dates) = 12)::INT AS is_december,
    (month(dates) IN (3, 6, 9, 12))::INT AS is_quarter_end_month,
    {_row_number_in_period_sql("year")} AS trading_day_of_year,
    trading_day_of_year / 260 AS trading_year_percentile"""


def _full_window_agg_sql(
    aggregate: str, expr: str, window_size: int, if_constant: str
) -> str:
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"""CASE WHEN count({expr}) {frame} < {window_size} THEN NULL
        WHEN min({expr}) {frame} = max({expr}) {frame} THEN {if_constant} ELSE {aggregate}({expr}) {frame} END"""


def _mean(expr: str, window_size: int) -> str:
    return _full_window_agg_sql("favg", expr, window_size, expr)


def _rolling_std_sql(expr: str, window_size: int) -> str:
    return _full_window_agg_sql("stddev_samp", expr, window_size, "0")


WINDOW_FEATURES_CTES = f"""
moves AS (
    SELECT *, x - lag(x) OVER w AS diff, last_value(x IGNORE NULLS) OVER w AS known,
        CASE WHEN x + 1e-6 > 0 THEN ln(x + 1e-6) END AS logarithm
    FROM points WINDOW w AS (PARTITION BY s ORDER BY t)
),
steps AS (
    SELECT *, known / nullif(lag(known) OVER w, 0) - 1 AS return_1, sign(diff)::INT AS direction,
        greatest(diff, 0) AS gain, greatest(-diff, 0) AS loss,
        coalesce(sign(diff) <> lag(sign(diff)) OVER w, true) AS turns
    FROM moves WINDOW w AS (PARTITION BY s ORDER BY t)
),
framed AS (
    SELECT *, 100 - 100 / (1 + {_mean("gain", 14)} / ({_mean("loss", 14)} + 1e-8)) AS rsi_14,
        {_mean("x", 20)} + 2 * {_rolling_std_sql("x", 20)} AS bb_upper,
        {_mean("x", 20)} - 2 * {_rolling_std_sql("x", 20)} AS bb_lower,
        (bb_upper - bb_lower) / nullif({_mean("x", 20)} + 1e-8, 0) AS bb_width,
        (known / nullif(lag(known, 5) OVER w, 0) - 1) * 100 AS roc_5,
        (known / nullif(lag(known, 21) OVER w, 0) - 1) * 100 AS roc_21,
        {_rolling_std_sql("return_1", 5)} * sqrt(252) AS volatility_5d,
        {_rolling_std_sql("return_1", 21)} * sqrt(252) AS volatility_21d,
        {_rolling_std_sql("return_1", 63)} * sqrt(252) AS volatility_63d,
        volatility_5d / (volatility_21d + 1e-8) AS vol_ratio_5_21,
        volatility_21d / (volatility_63d + 1e-8) AS vol_ratio_21_63,
        (x - {_mean("x", 5)}) / ({_rolling_std_sql("x", 5)} + 1e-8) AS zscore_5d,
        (x - {_mean("x", 21)}) / ({_rolling_std_sql("x", 21)} + 1e-8) AS zscore_21d,
        (x - {_mean("x", 63)}) / ({_rolling_std_sql("x", 63)} + 1e-8) AS zscore_63d,
        (count_if(turns) OVER w)::BIGINT AS streak,
        (count(CASE WHEN direction = 1 THEN 1 END) OVER (w ROWS 2 PRECEDING) = 3)::INT AS up_days,
        (count(CASE WHEN direction = -1 THEN 1 END) OVER (w ROWS 2 PRECEDING) = 3)::INT AS down_days,
        logarithm - lag(logarithm) OVER w AS log_diff,
        lag(x, 1) OVER w AS lag_1, lag(x, 2) OVER w AS lag_2, lag(x, 5) OVER w AS lag_5,
        {_mean("x", 3)} AS roll_mean_3, {_rolling_std_sql("x", 3)} AS roll_std_3,
        {_mean("x", 5)} AS roll_mean_5, {_rolling_std_sql("x", 5)} AS roll_std_5
    FROM steps WINDOW w AS (PARTITION BY s ORDER BY t)
)"""


def _next_ema_sql(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - {alpha}, a.idle + 1)"
    return f"coalesce(a.ema_{span} + (p.x - a.ema_{span}) * {alpha} / ({decay} + {alpha}), a.ema_{span}, p.x)"


EMA_CTES = f"""
recursion AS (
    SELECT s, t, x AS ema_12, x AS ema_26, x * 0 AS macd_signal, 0 AS idle FROM points WHERE t = 1
    UNION ALL
    SELECT p.s, p.t, {_next_ema_sql(12)} AS fast, {_next_ema_sql(26)} AS slow,
        0.8 * coalesce(a.macd_signal, 0) + 0.2 * (fast - slow), if(p.x IS NULL, a.idle + 1, 0)
    FROM recursion a JOIN points p ON p.s = a.s AND p.t = a.t + 1
),
averaged AS (SELECT *, ema_12 - ema_26 AS macd FROM recursion)"""

SPECTRUM_CTES = """
detrended AS (
    SELECT s, t - 1 AS t, count(*) OVER w AS n,
        CASE WHEN n = 1 THEN 0 ELSE x - regr_intercept(x, t) OVER w - regr_slope(x, t) OVER w * points.t END AS e
    FROM points WINDOW w AS (PARTITION BY s)
),
waves AS (SELECT *, unnest(range(n // 2 + 1)) AS k FROM detrended),
spectrum AS (
    SELECT s, n, k, 365 * k / n AS frequency, avg(e * e) AS variance,
        (sum(e * cos(2 * pi() * (k * t % n) / n)) ** 2 + sum(e * sin(2 * pi() * (k * t % n) / n)) ** 2)
            / n / n * if(k = 0 OR 2 * k = n, 1, 2) AS power
    FROM waves GROUP BY s, n, k
)"""


def pearson_sql(a: str, b: str) -> str:
    """Build SQL for the Pearson correlation over non-null pairs, which is null if either side is constant."""
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null_filter} < max({a}) {non_null_filter} AND min({b}) {non_null_filter} < max({b}) {non_null_filter} THEN corr({a}, {b}) END"


def scale(expr: str) -> str:
    """Build SQL for the population standard deviation, falling back to 1 for a constant column."""
    return f"CASE WHEN min({expr}) < max({expr}) THEN stddev_pop({expr}) ELSE 1 END"
