"""Test projection-based nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.helpers import run_sql
from tests.llm.made_up import collect_sorted_rows, add_conflicting_columns
from tidemark.llm import queries, queries_sql
from tidemark.llm.kd_tree import KdTree
from tidemark.llm.neighbours import (
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tidemark.session import create_local_df

pytestmark = pytest.mark.side_by_side


def vectors(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_kd_tree_shell_returns_exactly_the_points_between_radii():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(700, 3))
    query_points = rng.normal(size=(9, 3))
    inner_radius_sq = rng.random(9)
    leaves = KdTree(points, leaf_size=16).shell(
        query_points, np.arange(9), inner_radius_sq, inner_radius_sq + 1
    )
    shifted_distances = ((query_points[:, None] - points) ** 2).sum(
        axis=2
    ) - inner_radius_sq[:, None]
    actual = sorted(pair for leaf in leaves for pair in zip(*leaf, strict=True))
    assert actual == list(
        zip(
            *np.nonzero((shifted_distances > 0) & (shifted_distances <= 1)), strict=True
        )
    )


def test_early_termination_skips_most_candidates_in_clustered_cell():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 48)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (3000, 48)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = ProjectedIndex(np.arange(3000), points, SearchConfig())
    neighbours_pdf = index.nearest(np.arange(0, 3000, 50), points[::50]).to_pandas()
    assert (
        len(neighbours_pdf) == 60 * 20
        and (neighbours_pdf.query_id // 50 == neighbours_pdf.vec_id // 50).all()
    )
    assert index.verified < 0.1 * 60 * 3000


def test_meets_recall_target_across_cells_and_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    corpus_df = vectors(spark, list(enumerate(points.tolist())))
    config = SearchConfig(k=10, cell_rows=400, block_rows=30)
    neighbours = find_nearest_neighbours(
        corpus_df, corpus_df.where("vec_id % 20 = 0"), config
    ).collect()
    inner_products = points @ points.T
    np.fill_diagonal(inner_products, -np.inf)
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 20)
        for vec_id in np.argsort(-inner_products[query_id])[:10]
    }
    assert len(neighbours) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.95 * len(exact_pairs)
    assert all(
        row.score == pytest.approx(inner_products[row.query_id, row.vec_id], rel=1e-12)
        for row in neighbours
    )


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    corpus_df = vectors(spark, [(n, [0.1, 0.7, -0.3]) for n in range(900)])
    neighbours_df = find_nearest_neighbours(
        corpus_df, corpus_df.where("vec_id = 1"), SearchConfig(k=3, cell_rows=400)
    )
    assert collect_sorted_rows(neighbours_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-3.0, 0.5]),
        (1, [-3.0, 0.5]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=2),
    ]
    corpus_df = vectors(spark, rows)
    assert collect_sorted_rows(find_nearest_neighbours(corpus_df, corpus_df)) == [
        (0, 1, 1, -2.0),
        (1, 1, 0, -2.0),
    ]
    assert find_nearest_neighbours(vectors(spark, []), corpus_df).isEmpty()
    assert find_nearest_neighbours(corpus_df, vectors(spark, [])).isEmpty()


def test_projected_neighbours_query_meets_recall_target_with_exact_scores(
    spark, sample_tables
):
    actual_pdf = (
        queries.projected_neighbours(spark, f"{sample_tables}/sf0.1")
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    exact_pdf = run_sql(
        queries_sql.EXACT_NEIGHBOURS, f"{sample_tables}/sf0.1"
    ).to_pandas()
    matched_pdf = actual_pdf.merge(exact_pdf, on=["query_id", "vec_id"])
    assert len(actual_pdf) == len(exact_pdf) and len(matched_pdf) >= 0.95 * len(
        exact_pdf
    )
    np.testing.assert_allclose(matched_pdf.score_x, matched_pdf.score_y, rtol=1e-12)
    assert actual_pdf.groupby("query_id").score.is_monotonic_decreasing.all()
