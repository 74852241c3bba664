"""DuckDB SQL equivalents of the ``features`` queries."""

from tidemark.operators.matrix_indicators import MEASURES
from tidemark.queries.shared_sql import (
    EMA_CTES,
    CALENDAR_COLUMNS,
    DAYS_CTES,
    IMPUTED_VALUES_CTES,
    WINDOW_FEATURES_CTES,
    TIME_COLUMNS,
    scale,
)

_ID_COLUMNS_SQL = "row_id, series_id, dates"
_MEASURE_COLUMNS_SQL = ", ".join(MEASURES)


def _engineered_features_sql(source_query: str, backward: bool = True) -> str:
    """Build the ``engineered`` (feature table) and ``named`` (one row per feature) CTEs from ``source_query``."""
    windows = ["w", "reversed"] if backward else ["w"]
    fill_exprs = [
        "coalesce("
        + ", ".join(f"last_value({name} IGNORE NULLS) OVER {w}" for w in windows)
        + f", 0) AS {name}"
        for name in ("to_predict", *MEASURES)
    ]
    return f"""
WITH RECURSIVE {DAYS_CTES},
based AS (SELECT *, {TIME_COLUMNS}, {CALENDAR_COLUMNS} FROM ({source_query})),
points AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY split, series_id, feature) AS s
    FROM based UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (split, {_ID_COLUMNS_SQL}, t, to_predict))))
), {WINDOW_FEATURES_CTES}, {EMA_CTES},
engineered AS (
    SELECT split, {_ID_COLUMNS_SQL}, feature, {", ".join(fill_exprs)} FROM framed JOIN averaged USING (s, t)
    WINDOW w AS (PARTITION BY s ORDER BY t), reversed AS (PARTITION BY s ORDER BY t DESC)
),
named AS (
    SELECT * REPLACE (if(measure = 'x', feature, feature || '_' || measure) AS feature)
    FROM engineered UNPIVOT (amount FOR measure IN ({_MEASURE_COLUMNS_SQL}))
)"""


ORDER_AND_DEDUPLICATE = f"""
WITH {DAYS_CTES}
SELECT split, {_ID_COLUMNS_SQL},
    row_number() OVER (PARTITION BY split, series_id ORDER BY dates NULLS LAST, row_id) - 1 AS row_index, copies
FROM distinct_days
"""

IMPUTE_MISSING = f"""
WITH {IMPUTED_VALUES_CTES}
SELECT {_ID_COLUMNS_SQL}, feature, x,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'forward'
        WHEN later IS NOT NULL THEN 'backward' ELSE 'zero' END AS source
FROM filled WHERE split = 'train'
"""

TIME_FEATURES = f"WITH {DAYS_CTES} SELECT {_ID_COLUMNS_SQL}, {TIME_COLUMNS} FROM train"

CALENDAR_FEATURES = (
    f"WITH {DAYS_CTES} SELECT {_ID_COLUMNS_SQL}, {CALENDAR_COLUMNS} FROM train"
)

_SCALER = f"""
SELECT series_id, feature, count(*) AS n, avg(x) AS mean, {scale("x")} AS scale
FROM filled WHERE split = 'train' GROUP BY ALL
"""

SCALER_FIT = f"WITH {IMPUTED_VALUES_CTES} {_SCALER}"

STANDARD_SCALE = f"""
WITH {IMPUTED_VALUES_CTES}, scaler AS ({_SCALER})
SELECT split, {_ID_COLUMNS_SQL}, feature, (x - mean) / scale AS z
FROM filled LEFT JOIN scaler USING (series_id, feature) WHERE feature <> 'to_predict'
"""

ASSEMBLE_TRAINING_SET = f"""
WITH {IMPUTED_VALUES_CTES},
scaler AS (SELECT split, feature, avg(x) AS mean, {scale("x")} AS scale FROM filled WHERE split = 'train' GROUP BY ALL)
SELECT {_ID_COLUMNS_SQL},
    list((x - mean) / scale ORDER BY length(feature), feature) FILTER (feature <> 'to_predict') AS features,
    max((x - mean) / scale) FILTER (feature = 'to_predict') AS y_scaled,
    max(x) FILTER (feature = 'to_predict') AS y_restored
FROM filled JOIN scaler USING (split, feature) GROUP BY ALL
"""

BUILD_FEATURE_TABLE = f"{_engineered_features_sql('FROM train')} SELECT {_ID_COLUMNS_SQL}, feature, to_predict, {_MEASURE_COLUMNS_SQL} FROM engineered"

_FIRST_TEST_DAYS = (
    "(SELECT series_id, min(dates) AS first_day FROM test_days GROUP BY ALL)"
)
_HISTORY_AND_TEST = f"""
SELECT days.* REPLACE ('test' AS split, row_number() OVER (PARTITION BY series_id ORDER BY dates, row_id) AS t)
FROM days JOIN {_FIRST_TEST_DAYS} USING (series_id) WHERE days.split = 'test' OR dates < first_day
"""

WARM_START_TEST_FEATURES = f"""
{_engineered_features_sql(_HISTORY_AND_TEST, backward=False)}
SELECT {_ID_COLUMNS_SQL}, feature, {_MEASURE_COLUMNS_SQL} FROM engineered JOIN {_FIRST_TEST_DAYS} USING (series_id) WHERE dates >= first_day
"""

BUILD_LISTED_FEATURES = f"""
{_engineered_features_sql("FROM days")},
wanted AS (SELECT lower(trim(feature_name, ' ')) AS feature, min(line_no) AS line_no FROM wanted_features GROUP BY ALL)
SELECT split, {_ID_COLUMNS_SQL}, feature, line_no, amount AS x FROM named JOIN wanted USING (feature)
"""

ENGINEERED_FEATURE_CORRELATION = f"""
{_engineered_features_sql("FROM train")}
SELECT feature, favg(amount) AS mean, stddev_pop(amount) AS std,
    CASE WHEN std >= 1e-9 AND stddev_pop(to_predict) >= 1e-9 THEN corr(amount, to_predict) END AS r
FROM named GROUP BY feature
"""
