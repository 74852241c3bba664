"""DuckDB SQL equivalents of the ``diagnostics`` queries that do not require linear algebra."""

from tidemark.queries.shared_sql import (
    CALENDAR_COLUMNS,
    CLOSE_POINTS_CTES,
    DAYS_CTES,
    IMPUTED_VALUES_CTES,
    INPUT_COLUMNS_SQL,
    QUOTE_POINTS_CTES,
    SPECTRUM_CTES,
    pearson_sql,
)

LINEAR_TREND = f"""
WITH {QUOTE_POINTS_CTES},
lines AS (
    SELECT s, regr_slope(x, t - 1) AS slope, regr_intercept(x, t - 1) AS intercept
    FROM points GROUP BY s HAVING count(x) >= 2
)
SELECT quote_id, series_id, quoted_at, x, points.t - 1 AS t, slope, intercept,
    intercept + slope * (points.t - 1) AS trend, x - trend AS residual
FROM points LEFT JOIN lines USING (s)
"""

AUTOCORRELATION = f"""
WITH {QUOTE_POINTS_CTES}, later AS (SELECT *, unnest(range(1, 7))::INT AS lag FROM points)
SELECT later.series_id, lag, count(later.x + earlier.x) AS n_pairs, {pearson_sql("later.x", "earlier.x")} AS r
FROM later LEFT JOIN points earlier ON earlier.s = later.s AND earlier.t = later.t - lag GROUP BY ALL
"""

DOMINANT_CYCLES = f"""
WITH {CLOSE_POINTS_CTES}, {SPECTRUM_CTES}
SELECT s AS series_id, (row_number() OVER (PARTITION BY s ORDER BY power DESC, k))::INT AS peak_rank,
    k, frequency, n / k AS period_days, power, power / variance AS variance_share
FROM spectrum WHERE k > 0 AND power > 1e-12 QUALIFY peak_rank <= 3
"""

CALENDAR_EFFECTS = f"""
WITH {DAYS_CTES}, flags AS (SELECT series_id, to_predict, {CALENDAR_COLUMNS} FROM train)
SELECT series_id, flag, count(to_predict) FILTER (is_on = 1) AS n_on, avg(to_predict) FILTER (is_on = 1) AS mean_on,
    count(to_predict) FILTER (is_on = 0) AS n_off, avg(to_predict) FILTER (is_on = 0) AS mean_off,
    mean_on - mean_off AS effect
FROM flags UNPIVOT (is_on FOR flag IN (COLUMNS('^is_'))) GROUP BY series_id, flag
"""

LAG_REGRESSION = f"""
WITH {DAYS_CTES},
later AS (SELECT series_id, t, to_predict AS y, unnest([1, 2, 3]) AS lag FROM train),
pairs AS (
    SELECT later.series_id, lag, y, CASE WHEN y IS NOT NULL THEN to_predict END AS x
    FROM later LEFT JOIN train ON train.series_id = later.series_id AND train.t = later.t - lag
)
SELECT series_id, lag, count(x) AS n_pairs, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM pairs GROUP BY ALL
"""

STANDARDIZED_LAG_PAIRS = f"""
WITH {DAYS_CTES},
later AS (SELECT row_id, series_id, dates, t, to_predict AS y, unnest(range(1, 7))::INT AS lag FROM train),
pairs AS (SELECT *, lag(y, lag) OVER (PARTITION BY series_id, lag ORDER BY t) AS x FROM later)
SELECT row_id, series_id, dates, lag,
    CASE WHEN min(x) OVER w < max(x) OVER w THEN (x - avg(x) OVER w) / stddev_samp(x) OVER w END AS x,
    CASE WHEN min(y) OVER w < max(y) OVER w THEN (y - avg(y) OVER w) / stddev_samp(y) OVER w END AS y
FROM pairs WINDOW w AS (PARTITION BY series_id, lag)
"""

CROSS_CORRELATION = f"""
WITH {DAYS_CTES},
cells AS (SELECT *, unnest(range(1, 7))::INT AS lag FROM train UNPIVOT INCLUDE NULLS (x FOR feature IN ({INPUT_COLUMNS_SQL}))),
pairs AS (
    SELECT series_id, feature, lag, to_predict AS y,
        lag(x, lag) OVER (PARTITION BY series_id, feature, lag ORDER BY t) AS earlier
    FROM cells
)
SELECT series_id, feature, lag, count(y + earlier) AS n_pairs, {pearson_sql("y", "earlier")} AS r FROM pairs GROUP BY ALL
"""

PERIODOGRAM = f"""
WITH {IMPUTED_VALUES_CTES},
points AS (SELECT series_id AS s, t, x FROM filled WHERE split = 'train' AND feature = 'to_predict'), {SPECTRUM_CTES}
SELECT s AS series_id, k, frequency, power FROM spectrum
"""

CYCLE_BANDS = f"""
WITH named AS (
    SELECT *, [abs(ln(frequency / 365 * 261 / yearly)) FOR yearly IN [1, 2, 4, 6, 12, 26, 52, 104]] AS distances,
        ['annual', 'semiannual', 'quarterly', 'bimonthly', 'monthly', 'biweekly', 'weekly', 'semiweekly']
            [list_position(distances, list_min(distances))] AS cycle
    FROM ({PERIODOGRAM}) WHERE k > 0
),
bands AS (SELECT series_id, cycle, count(*) AS n_frequencies, sum(power) AS power FROM named GROUP BY ALL)
SELECT *, CASE WHEN sum(power) OVER w > 1e-12 THEN power / sum(power) OVER w END AS variance_share
FROM bands WINDOW w AS (PARTITION BY series_id)
"""

SEASONAL_DESIGN = f"""
WITH {DAYS_CTES},
ahead AS (
    SELECT series_id, max(t) AS n, max(dates) + unnest(range(1, 520))::INT AS dates FROM train GROUP BY series_id
),
extended AS (
    SELECT series_id, t, row_id, dates FROM train
    UNION ALL
    SELECT series_id, n + row_number() OVER (PARTITION BY series_id ORDER BY dates) AS t, NULL, dates
    FROM ahead WHERE isodow(dates) <= 5 QUALIFY t <= n + 360
),
angled AS (SELECT *, 2 * pi() * (dayofyear(dates) - 1) / dayofyear(make_date(year(dates), 12, 31)) AS a FROM extended)
SELECT series_id, t, row_id, dates, 1 AS const,
    {", ".join(f"((t - 1) % 5 = {j})::INT AS cycle_{j}" for j in range(1, 5))},
    {", ".join(f"sin({k} * a) AS sin_{k}, cos({k} * a) AS cos_{k}" for k in range(1, 7))}
FROM angled
"""
