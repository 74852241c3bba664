"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from tidemark.operators.regression import RIDGE_ALPHA
from tidemark.queries.shared_sql import DAYS_CTES, pearson_sql, scale

TIME_SERIES_SPLIT = f"""
WITH {DAYS_CTES},
schemes AS (SELECT series_id, list(dates ORDER BY t) AS d, unnest([3, 5]) AS n_splits FROM train GROUP BY series_id),
folds AS (SELECT *, len(d) // (n_splits + 1) AS valid_rows, unnest(range(n_splits))::INT AS fold FROM schemes)
SELECT series_id, n_splits, fold, len(d) - (n_splits - fold) * valid_rows AS train_rows, valid_rows,
    d[train_rows] AS train_end, d[train_rows + 1] AS valid_start, d[train_rows + valid_rows] AS valid_end
FROM folds WHERE valid_rows > 0
"""

_FORECASTS_CTE = """
labelled AS (
    SELECT series_id, dates, arg_max(to_predict, row_id) AS y
    FROM train_days WHERE dates IS NOT NULL AND isfinite(to_predict) GROUP BY ALL
),
forecasts AS (
    SELECT model_tag, series_id, dates, last(predicted ORDER BY entry_id) AS p
    FROM submissions WHERE dates IS NOT NULL GROUP BY ALL HAVING isfinite(p)
),
together AS (
    SELECT series_id, dates, y, max(p) FILTER (model_tag = '3.1') AS p1, max(p) FILTER (model_tag = '3.10') AS p2,
        max(p) FILTER (model_tag = '4.0') AS p3
    FROM forecasts LEFT JOIN labelled USING (series_id, dates) GROUP BY ALL HAVING p1 + p2 + p3 IS NOT NULL
)"""


def _build_weights_cte(group_key: str) -> str:
    """Build the ``weights`` CTE, which solves for three ridge weights per group of labelled days using Cramer's rule."""
    return f"""
pools AS (SELECT *, {group_key} AS pool FROM together WHERE y IS NOT NULL),
scalers AS (SELECT pool, count(*) AS n_days, avg(y) AS m, {scale("y")} AS s FROM pools GROUP BY pool),
scaled AS (
    SELECT pool, (p1 - m) / s AS u, (p2 - m) / s AS v, (p3 - m) / s AS w, (y - m) / s AS z
    FROM pools JOIN scalers USING (pool)
),
normal AS (
    SELECT pool, array_value(sum(u * u) + {RIDGE_ALPHA}, sum(u * v), sum(u * w)) AS a,
        array_value(sum(v * u), sum(v * v) + {RIDGE_ALPHA}, sum(v * w)) AS b,
        array_value(sum(w * u), sum(w * v), sum(w * w) + {RIDGE_ALPHA}) AS c,
        array_value(sum(z * u), sum(z * v), sum(z * w)) AS d
    FROM scaled GROUP BY pool
),
weights AS (
    SELECT scalers.*, array_dot_product(a, array_cross_product(b, c)) AS determinant,
        array_dot_product(d, array_cross_product(b, c)) / determinant AS w1,
        array_dot_product(a, array_cross_product(d, c)) / determinant AS w2,
        array_dot_product(a, array_cross_product(b, d)) / determinant AS w3
    FROM normal JOIN scalers USING (pool)
)"""


EVALUATE_FOLDS = f"""
WITH {_FORECASTS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY dates DESC) - 1 AS from_end,
        count(*) OVER (PARTITION BY series_id) // 6 AS size
    FROM labelled
),
errors AS (
    SELECT model_tag, series_id, (4 - from_end // size)::INT AS fold, count(*) AS n_scored, avg((p - y) ** 2) AS mse
    FROM forecasts JOIN placed USING (series_id, dates) WHERE from_end < 5 * size GROUP BY ALL
)
SELECT *, avg(mse) OVER w AS mean_mse, stddev_pop(mse) OVER w AS std_mse
FROM errors WINDOW w AS (PARTITION BY model_tag, series_id)
"""

FORECAST_AGREEMENT = f"""
WITH {_FORECASTS_CTE},
pairs AS (
    SELECT series_id, unnest(['3.1', '3.1', '3.10']) AS model_a, unnest(['3.10', '4.0', '4.0']) AS model_b,
        unnest([p1, p1, p2]) AS a, unnest([p2, p3, p3]) AS b
    FROM together
)
SELECT series_id, model_a, model_b, count(*) AS n_days, {pearson_sql("a", "b")} AS r, avg(a - b) AS mean_gap,
    sqrt(avg((a - b) ** 2)) AS rms_gap
FROM pairs GROUP BY ALL
"""

RIDGE_BLEND = f"""
WITH {_FORECASTS_CTE}, {_build_weights_cte("series_id")}
SELECT pool AS series_id, unnest(['3.1', '3.10', '4.0']) AS model_tag, n_days, unnest([w1, w2, w3]) AS weight
FROM weights
"""

BLENDED_SUBMISSION = f"""
WITH {_FORECASTS_CTE}, {_build_weights_cte("0")}
SELECT series_id, dates AS id, m + w1 * (p1 - m) + w2 * (p2 - m) + w3 * (p3 - m) AS to_predict
FROM together LEFT JOIN weights ON pool = 0 WHERE y IS NULL
"""

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_TIMESTAMPED_LINES_CTE = r"""
timed AS (
    SELECT *, try_strptime(line_text[:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at, line_text[34:] AS message,
        try_cast(nullif(regexp_extract(line_text, 'MSE: ([^ ]*)$', 1), 'nan') AS DOUBLE) AS mse
    FROM run_log WHERE regexp_matches(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - INFO - ')
        AND logged_at IS NOT NULL
)"""
_TRIALS_CTE = rf"""{_TIMESTAMPED_LINES_CTE},
trials AS (
    SELECT min(line_id) AS line_id, run_id, logged_at, mse, split_part(message, ' ', 2)::INT AS trial,
        regexp_extract(message, '\{{.*\}}') AS settings,
        CASE WHEN regexp_matches(settings, '(^.|, )''iterations'': ') THEN 'shallow_boosted'
            WHEN regexp_matches(settings, '(^.|, )''min_samples_leaf'': ') THEN 'forest' ELSE 'boosted' END AS learner
    FROM timed WHERE regexp_full_match(message, 'Trial \d{{1,9}} - Params: \{{.*\}} - MSE: ({_NUMBER_PATTERN}|nan)')
    GROUP BY run_id, logged_at, mse, message
)"""

LOAD_TRIAL_LOG = f"""
WITH {_TRIALS_CTE},
entries AS (
    SELECT *, unnest(string_split(settings[2:-2], ', ')) AS entry,
        generate_subscripts(string_split(settings[2:-2], ', '), 1) AS place
    FROM trials
),
counted AS (
    SELECT *, split_part(entry, '''', 2) AS setting, entry[length(setting) + 5:] AS written
    FROM entries WHERE regexp_matches(entry, '^''[^'']*'': ')
    QUALIFY place = max(place) OVER (PARTITION BY line_id, setting)
)
SELECT line_id, run_id, logged_at, learner, trial, mse, setting, written::DOUBLE AS setting_value
FROM counted WHERE regexp_full_match(written, '{_NUMBER_PATTERN}')
"""

BEST_TRIAL = f"""
WITH {_TRIALS_CTE}
SELECT run_id, learner, count(*) OVER w AS n_trials, line_id, trial, mse, settings FROM trials WHERE mse IS NOT NULL
WINDOW w AS (PARTITION BY run_id, learner) QUALIFY row_number() OVER (w ORDER BY mse, line_id) = 1
"""

SEARCH_PROGRESS = f"""
WITH {_TRIALS_CTE}
SELECT run_id, learner, line_id, trial, mse, row_number() OVER w AS n_trials, min(mse) OVER w AS best_mse
FROM trials WHERE mse IS NOT NULL WINDOW w AS (PARTITION BY run_id, learner ORDER BY line_id)
"""

FOLD_SUMMARY = rf"""
WITH {_TIMESTAMPED_LINES_CTE},
folds AS (
    SELECT run_id, split_part(message, ' ', 2)::INT AS fold, last(mse ORDER BY line_id) AS mse
    FROM timed WHERE regexp_full_match(message, 'Fold \d{{1,9}} MSE: ({_NUMBER_PATTERN}|nan)') GROUP BY ALL
)
SELECT run_id, count(*)::INT AS n_folds, CASE WHEN count(mse) = n_folds THEN avg(mse) END AS mean_mse,
    CASE WHEN count(mse) = n_folds THEN stddev_pop(mse) END AS std_mse
FROM folds GROUP BY run_id
"""
