"""Test that tree training on large samples matches MLlib and avoids shuffling a histogram per node."""

import gc
import tracemalloc
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from tidemark.models import growth, trees
from tidemark.models.binning import NUM_BINS, vector_values
from tidemark.models.examples import Sample, fitting, persist_examples
from tidemark.models.learners import BOOSTED, FOREST, SHALLOW_BOOSTED, boosted_trees
from tidemark.models.nodes import NODE_DTYPE, Routes, TreeParams, add_to_histograms

ROWS, WIDTH = 4_000, 5


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples with noisy labels and five features: three continuous, one binary and one constant."""
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(size=(ROWS, 3)).round(2), rng.random(ROWS) < 0.2, np.ones(ROWS)]
    )
    labels = (
        np.sin(2 * features[:, 0])
        + features[:, 1] * features[:, 3]
        + rng.normal(scale=0.3, size=ROWS)
    )
    days = pd.DataFrame(
        {
            "row_id": range(ROWS),
            "series_id": 1,
            "dates": pd.date_range("2010", periods=ROWS).date,
        }
    )
    df = spark.createDataFrame(
        days.assign(to_predict=labels, features=features.tolist())
    )
    return (
        persist_examples(df, WIDTH, ROWS)
        .repartition(4, "row_id")
        .sortWithinPartitions("row_id")
        .checkpoint()
    )


@pytest.fixture
def all_are_large(monkeypatch):
    monkeypatch.setattr("tidemark.models.examples.LARGEST_MLLIB_VALUES", 0)


def test_deep_tree_shuffle_is_bounded_by_sample_size(spark):
    sample = make_large_sample(spark, 60_000, 100)
    bytes_before = get_shuffle_write_bytes(spark)
    with fitting(sample):
        FOREST.fit(
            sample,
            {"trees": 1, "max_depth": 14, "min_leaf_rows": 2, "column_share": 1.0},
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * sample.n * sample.width


@pytest.mark.parametrize("aggregated_levels", [2, 8])
def test_boosted_trees_without_subsampling_match_mllib(
    examples, all_are_large, monkeypatch, aggregated_levels
):
    monkeypatch.setattr(growth, "AGGREGATED_LEVELS", aggregated_levels)
    monkeypatch.setattr(growth, "LARGEST_BRANCH_VALUES", 600 * WIDTH)
    monkeypatch.setattr(growth, "GROUP_VALUES", 900 * WIDTH)
    monkeypatch.setattr(growth, "MOST_COLLECTED_PARTS", aggregated_levels)
    monkeypatch.setattr(trees, "TREES_PER_UPDATE", 2)
    monkeypatch.setattr(trees, "TREES_PER_CHECKPOINT", 2)
    sample = Sample.of(examples)
    params = {"trees": 4, "max_depth": 6, "learning_rate": 0.3, "min_leaf_rows": 15}
    with fitting(sample):
        fitted = BOOSTED.fit(sample, params).model
    expected = boosted_trees(params).fit(sample.standardized)
    assert [len(nodes) for nodes in fitted.trees] == [
        tree.numNodes for tree in expected.trees
    ]
    actual, expected = (
        collect_ordered_values(model.transform(examples), "prediction")
        for model in (fitted, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)


def test_forest_mse_is_close_to_mllib(examples, monkeypatch):
    sample = Sample.of(examples.where("row_id < 3000"))
    holdout_df = examples.where("row_id >= 3000")
    params = {"trees": 30, "max_depth": 7, "min_leaf_rows": 8, "column_share": 0.8}

    def compute_holdout_mse() -> float:
        with fitting(sample):
            forecasts = FOREST.fit(sample, params).predict(holdout_df)
        return np.mean(collect_ordered_values(forecasts, "predicted - to_predict") ** 2)

    expected = compute_holdout_mse()
    monkeypatch.setattr("tidemark.models.examples.LARGEST_MLLIB_VALUES", 0)
    assert (
        compute_holdout_mse()
        == compute_holdout_mse()
        == pytest.approx(expected, rel=0.1)
    )


@pytest.mark.parametrize("count", [0, 100, 40_000])
def test_histograms_count_each_row_once_per_feature(count):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(WIDTH, 2 * count), dtype=np.uint8)
    row_indices = np.arange(count) * 2
    node_indices = rng.integers(3, size=count)
    row_stats = 1 + 1j * rng.normal(size=count)
    actual, expected = np.zeros((2, 3, WIDTH, NUM_BINS), complex)
    add_to_histograms(actual, bins, row_indices, node_indices, row_stats)
    for column in range(WIDTH):
        np.add.at(
            expected, (node_indices, column, bins[column, row_indices]), row_stats
        )
    np.testing.assert_allclose(actual, expected, atol=1e-10)


@pytest.mark.parametrize(
    ("share", "mean", "variance"), [(None, 1, 1), (0.3, 0.3, 0.21), (1.0, 1, 0)]
)
def test_row_sampling_with_and_without_replacement(share, mean, variance):
    weights = growth.sample_row_weights(1_000_000, share, np.random.default_rng(0))
    assert (weights.mean(), weights.var()) == pytest.approx((mean, variance), abs=0.01)


def test_vector_values_handles_sparse_and_dense_vectors(spark):
    df = spark.createDataFrame(
        [(Vectors.dense(0, 2, 0),), (Vectors.sparse(3, {1: 2}),)], ["features"]
    )
    assert [values for (values,) in df.select(vector_values("features")).collect()] == [
        [0, 2, 0]
    ] * 2


def test_small_wide_sample_is_binned_into_one_partition(spark):
    sample = make_large_sample(spark, 3_000, 2_000)
    with fitting(sample):
        assert sample.binned().blocks.getNumPartitions() == 1


def test_batch_prediction_does_not_copy_deep_tree_nodes():
    depth = 17
    features = np.random.default_rng(0).normal(size=(17, 100))
    nodes = np.zeros(2 ** (depth + 1) - 1, NODE_DTYPE)
    internal = np.arange(2**depth - 1)
    nodes["depth"], nodes["value"] = np.log2(np.arange(len(nodes)) + 1), np.arange(
        len(nodes)
    ) - len(internal)
    nodes["left"][internal], nodes["column"][internal] = (
        2 * internal + 1,
        nodes["depth"][internal],
    )
    routes = Routes.of([nodes, np.zeros(1, NODE_DTYPE), nodes], binned=False)
    forecasts, peak_bytes = measure_peak_memory(
        lambda: routes.summed_values(features, np.arange(100))
    )
    np.testing.assert_array_equal(
        forecasts, 2 * (2 ** np.arange(depth)[::-1] @ (features > 0))
    )
    assert peak_bytes < len(nodes)


@pytest.mark.parametrize(("share", "count"), [(1.0, 1), (1.0, 70), (0.5, 3), (0.1, 3)])
def test_pairwise_histograms_allocate_one_wide_index_per_row(share, count):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(WIDTH, 500_000), dtype=np.uint8)
    row_indices = np.flatnonzero(rng.random(bins.shape[1]) < share)
    node_indices = rng.integers(count, size=len(row_indices))
    row_stats = 1 + 1j * rng.normal(size=len(row_indices))
    actual, expected = np.zeros((2, count, WIDTH, NUM_BINS), complex)
    _, peak_bytes = measure_peak_memory(
        lambda: add_to_histograms(actual, bins, row_indices, node_indices, row_stats)
    )
    for column in range(WIDTH):
        np.add.at(
            expected, (node_indices, column, bins[column, row_indices]), row_stats
        )
    np.testing.assert_allclose(actual, expected, atol=1e-10)
    assert peak_bytes < 15 * bins.shape[1] + 100 * count * NUM_BINS**2


def test_large_narrow_sample_does_not_shuffle_histograms(spark):
    sample = make_large_sample(spark, 60_000, 10)
    bytes_before = get_shuffle_write_bytes(spark)
    with fitting(sample):
        FOREST.fit(sample, FOREST.standard | {"trees": 20})
    assert get_shuffle_write_bytes(spark) - bytes_before < sample.n * sample.width


def test_small_fold_of_large_table_shuffles_less_than_fold_size(spark):
    df = (
        make_large_sample(spark, 10_000, 100).rows.repartition(8, "row_id").checkpoint()
    )
    fold = Sample.of(df.where("row_id < 5000"))
    bytes_before = get_shuffle_write_bytes(spark)
    with fitting(fold):
        BOOSTED.fit(
            fold, BOOSTED.standard | {"trees": 1, "max_depth": 12, "column_share": 1.0}
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 8 * fold.n * fold.width


def test_persisted_examples_do_not_rerun_array_conversion_udf(spark, capsys):
    df = make_large_sample(spark, 10, 4).rows
    df.explain()
    assert "UDF" not in capsys.readouterr().out
    assert (
        len(df.first().features)
        == df.schema["features"].metadata["ml_attr"]["num_attrs"]
        == 4
    )


def test_tree_workers_exclude_modules_from_garbage_collection(spark):
    gc_tracked_count = spark.sparkContext.accumulator(0)

    def generate_blocks(_):
        yield (0, 0), np.array([[0, 1]], np.uint8), np.array([0.0, 1.0])
        gc_tracked_count.add(sum(obj is np for obj in gc.get_objects()))

    blocks_rdd = spark.sparkContext.parallelize([0], 1).flatMap(generate_blocks)
    (stump,) = growth.TreeGrower(TreeParams(1, 1, 1.0, 1.0), 1).trees(blocks_rdd, [0])
    assert (list(stump["value"]), gc_tracked_count.value) == ([0.5, 0, 1], 0)


def test_forest_aggregates_only_candidate_features_in_batched_passes(
    spark, all_are_large, monkeypatch
):
    sample = make_large_sample(spark, 4_000, 100)
    shapes = []
    original_fn = growth._added_up
    monkeypatch.setattr(
        growth,
        "_added_up",
        lambda parts, shape: shapes.append(shape) or original_fn(parts, shape),
    )
    with fitting(sample):
        assert (
            len(FOREST.fit(sample, FOREST.standard | {"trees": 40}).model.trees) == 40
        )
    assert {num_features for _, num_features, _ in shapes} == {30}
    assert len(shapes) < 30
    assert np.prod(shapes, axis=1).max() <= growth.BINS_PER_PASS


@pytest.mark.parametrize(
    "shape",
    [
        TreeParams(7, 50, 0.3, None),
        TreeParams(10, 50, 0.25, 0.8),
        TreeParams(3, 1, 0.01, 1.0),
    ],
)
def test_candidate_feature_histograms_give_same_trees_as_full_histograms(
    spark, monkeypatch, shape
):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(2, 20, 30_000), dtype=np.uint8)
    labels = bins.mean(axis=1) + rng.normal(size=(2, 30_000))
    blocks_rdd = spark.sparkContext.parallelize(
        list(zip([(0, 0), (1, 0)], bins, labels, strict=True)), 2
    )
    monkeypatch.setattr(growth, "BINS_PER_PASS", 20_000)
    actual = np.concatenate(growth.TreeGrower(shape, 20).trees(blocks_rdd, range(2)))
    monkeypatch.setattr(growth, "LARGEST_NARROW_SHARE", 0)
    expected = np.concatenate(growth.TreeGrower(shape, 20).trees(blocks_rdd, range(2)))
    for name in NODE_DTYPE.names:
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-8)


def test_subsequent_shallow_trials_on_small_fold_do_not_shuffle(spark):
    df = make_large_sample(spark, 2_000, 100).rows.repartition(8, "row_id").checkpoint()
    fold = Sample.of(df.where("row_id < 500"))
    params = SHALLOW_BOOSTED.standard | {"trees": 1}
    with fitting(fold):
        SHALLOW_BOOSTED.fit(fold, params)
        bytes_before = get_shuffle_write_bytes(spark)
        SHALLOW_BOOSTED.fit(fold, params | {"max_depth": 8})
    assert get_shuffle_write_bytes(spark) == bytes_before


def make_large_sample(spark, num_rows: int, num_features: int) -> Sample:
    """Build a sample of independent features whose label is the feature at index 3 plus noise."""
    features_expr = f"transform(sequence(1, {num_features}), at -> double(pmod(xxhash64(id, at), 1000))) AS features"
    df = spark.range(num_rows).selectExpr(
        "id AS row_id", "1L AS series_id", "DATE'2020-01-01' AS dates", features_expr
    )
    labeled_df = df.selectExpr(
        "*", "features[3] + pmod(xxhash64(row_id), 200) AS to_predict"
    )
    return Sample.of(persist_examples(labeled_df, num_features, num_rows))


def get_shuffle_write_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def measure_peak_memory[T](func: Callable[[], T]) -> tuple[T, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def collect_ordered_values(df, expr: str) -> np.ndarray:
    return (
        df.selectExpr("row_id", f"{expr} AS value")
        .toPandas()
        .sort_values("row_id")
        .value.to_numpy()
    )
