"""Parse trials and fold errors from the text logs of previous training runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import DATE_PATTERN
from tidemark.functions.numeric import DECIMAL_PATTERN, parse_decimal
from tidemark.operators.series import SeriesSpec, order_series
from tidemark.session import materialize
from tidemark.sources.store import Store

# Log line format: a timestamp, the log level, then either a trial or a fold result message.
_LOG_PREFIX_PATTERN = (
    rf"({DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}) - INFO - "
)
_TRIAL_MESSAGE_PATTERN = (
    rf"Trial ([0-9]{{1,9}}) - Params: (\{{.*\}}) - MSE: ({DECIMAL_PATTERN}|nan)"
)
_FOLD_MESSAGE_PATTERN = rf"Fold ([0-9]{{1,9}}) MSE: ({DECIMAL_PATTERN}|nan)"
_PARAM_ENTRY_PATTERN = r"(?s)\A'([^']*)': (.*)\z"

TRIALS_TABLE = "logged_trials"
TRIALS_SCHEMA = (
    "line_id bigint, run_id bigint, logged_at timestamp_ntz, learner string, trial int, mse double,"
    " setting string, setting_value double, line_digest string"
)


def parse_trial_lines(log_df: DataFrame) -> DataFrame:
    """Parse trial lines, deduplicated per run, into rows with the inferred learner and raw ``settings`` string."""
    candidates = log_df.where(F.col("line_text").contains(" - INFO - Trial "))
    distinct_lines = candidates.groupBy("run_id", "line_text").agg(
        F.min("line_id").alias("line_id")
    )
    entries = F.split(F.expr("substring(settings, 2, length(settings) - 2)"), ", ")
    parsed_entries = F.transform(
        F.filter(entries, lambda entry: entry.rlike(_PARAM_ENTRY_PATTERN)),
        _parse_param_entry,
    )
    learner = (
        F.when(F.array_contains("_entries.name", "iterations"), "shallow_boosted")
        .when(F.array_contains("_entries.name", "min_samples_leaf"), "forest")
        .otherwise("boosted")
    )
    trials = _parse_matching_lines(
        distinct_lines, _TRIAL_MESSAGE_PATTERN, "trial", "settings"
    )
    return trials.withColumn("_entries", parsed_entries).withColumn("learner", learner)


def parse_trial_params(log_df: DataFrame) -> DataFrame:
    """Return one row per trial line and numeric parameter. If a name repeats in a line, use its last occurrence."""
    reversed_names = F.reverse("_entries.name")
    last_entries = F.filter(
        "_entries",
        lambda entry, index: index
        == F.size(reversed_names) - F.array_position(reversed_names, entry["name"]),
    )
    return (
        parse_trial_lines(log_df)
        .withColumn("line_digest", F.sha2("line_text", 256))
        .select(
            "line_id",
            "run_id",
            "logged_at",
            "learner",
            "trial",
            "mse",
            F.inline(last_entries),
            "line_digest",
        )
        .withColumnsRenamed({"name": "setting", "value": "setting_value"})
        .where("setting_value IS NOT NULL")
    )


def load_trials(log_df: DataFrame, store: Store) -> DataFrame:
    """Append trial lines that are not already stored, and return the full table.

    Files are sorted by run, so a filter on one run can skip most of each file.
    """
    new_trials = parse_trial_params(log_df).join(
        store.read_all(TRIALS_TABLE, TRIALS_SCHEMA),
        ["run_id", "line_digest"],
        "left_anti",
    )
    store.write(TRIALS_TABLE, new_trials.sortWithinPartitions("run_id", "line_id"))
    return store.read_all(TRIALS_TABLE, TRIALS_SCHEMA).drop("line_digest")


def get_best_trials(log_df: DataFrame) -> DataFrame:
    """Return the lowest-MSE trial (earliest on ties) and the scored trial count ``n_trials`` per run and learner."""
    best_trial = F.min(F.struct("mse", "line_id", "trial", "settings")).alias("_best")
    grouped_trials = (
        parse_trial_lines(log_df).where("mse IS NOT NULL").groupBy("run_id", "learner")
    )
    return grouped_trials.agg(F.count("*").alias("n_trials"), best_trial).select(
        "run_id",
        "learner",
        "n_trials",
        "_best.line_id",
        "_best.trial",
        "_best.mse",
        "_best.settings",
    )


def get_search_progress(log_df: DataFrame) -> DataFrame:
    """Return each scored trial with a running ``n_trials`` and ``best_mse``, in log order per run and learner."""
    scored_trials = (
        parse_trial_lines(log_df)
        .where("mse IS NOT NULL")
        .select("run_id", "learner", "line_id", "trial", "mse")
    )
    ordered_trials = order_series(
        materialize(scored_trials), SeriesSpec(("run_id", "learner"), ("line_id",))
    )
    progress_df = (
        ordered_trials.numbered("n_trials", start=1)
        .running_max({"_negated": "-mse"})
        .rows
    )
    return progress_df.selectExpr(
        *scored_trials.columns, "n_trials", "-_negated AS best_mse"
    )


def parse_fold_errors(log_df: DataFrame) -> DataFrame:
    """Return the latest ``mse`` per run and ``fold``, so a restart overrides earlier values. NaN becomes null."""
    lines = _parse_matching_lines(log_df, _FOLD_MESSAGE_PATTERN, "fold")
    return lines.groupBy("run_id", "fold").agg(F.max_by("mse", "line_id").alias("mse"))


def _parse_matching_lines(
    log_df: DataFrame, message_pattern: str, number_column: str, *text_columns: str
) -> DataFrame:
    """Parse lines whose message fully matches a pattern that captures a number, any text fields and the MSE."""
    pattern = rf"(?s)\A{_LOG_PREFIX_PATTERN}{message_pattern}\z"
    timestamp, number, *text_values, mse = (
        F.regexp_extract("line_text", pattern, group + 1)
        for group in range(3 + len(text_columns))
    )
    columns = {
        "logged_at": F.translate(timestamp, ",", ".").try_cast("timestamp_ntz"),
        number_column: number.try_cast("int"),
        **dict(zip(text_columns, text_values, strict=True)),
        "mse": F.nanvl(mse.try_cast("double"), F.lit(None)),
    }
    return log_df.withColumns(columns).where("logged_at IS NOT NULL")


def _parse_param_entry(entry: Column) -> Column:
    value = parse_decimal(F.regexp_extract(entry, _PARAM_ENTRY_PATTERN, 2))
    return F.struct(
        F.regexp_extract(entry, _PARAM_ENTRY_PATTERN, 1).alias("name"),
        value.alias("value"),
    )
