"""The three tree learners and their hyperparameters. Small samples use MLlib; large ones use the ``trees`` module."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from tidemark.models.binning import NUM_BINS, SEED, BinnedRows
from tidemark.models.examples import Sample
from tidemark.models.trees import Hyperparameters, TreeSum, bag, boost
from tidemark.operators.scaling import ColumnScaler


@dataclass(frozen=True)
class FittedModel:
    """A model trained on a standardised label, with the scaler that restores predictions to the original units."""

    model: Model | TreeSum
    label: ColumnScaler

    def predict(self, examples: DataFrame, output_col: str = "predicted") -> DataFrame:
        scored_df = self.model.transform(examples)
        return scored_df.withColumn(output_col, self.label.restore("prediction")).drop(
            "prediction"
        )

    def save_model(self, spark: SparkSession, path: str) -> None:
        if isinstance(self.model, TreeSum):
            self.model.save(spark, path)
        else:
            self.model.save(path)


@dataclass(frozen=True)
class Learner:
    """A model family. ``space`` maps each hyperparameter to its inclusive search range, or None if MLlib lacks it."""

    name: str
    space: dict[str, tuple[float, float] | None]
    standard: Hyperparameters
    estimator: Callable[[Hyperparameters], Estimator]
    model_type: type[Model]
    grow: Callable[[SparkSession, BinnedRows, Hyperparameters], TreeSum]

    def fit(self, sample: Sample, settings: Hyperparameters) -> FittedModel:
        if sample.is_large:
            return FittedModel(
                self.grow(sample.rows.sparkSession, sample.binned(), settings),
                sample.label,
            )
        return FittedModel(
            self.estimator(settings).fit(sample.standardized), sample.label
        )

    def load_model(self, spark: SparkSession, path: str) -> Model | TreeSum:
        return (
            TreeSum.load(spark, path)
            if TreeSum.is_saved_in(spark, path)
            else self.model_type.load(path)
        )


def boosted_trees(settings: Hyperparameters) -> GBTRegressor:
    """Build a squared-loss GBT regressor. MLlib fits later trees to twice the residual, so the step size is halved."""
    return GBTRegressor(
        maxIter=settings["trees"],
        maxDepth=settings["max_depth"],
        stepSize=settings["learning_rate"] / 2,
        subsamplingRate=settings.get("row_share", 1.0),
        featureSubsetStrategy=str(float(settings.get("column_share", 1.0))),
        minInstancesPerNode=settings.get("min_leaf_rows", 1),
        maxBins=NUM_BINS,
        seed=SEED,
    )


def random_forest(settings: Hyperparameters) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=settings["trees"],
        maxDepth=settings["max_depth"],
        featureSubsetStrategy=str(float(settings["column_share"])),
        minInstancesPerNode=settings["min_leaf_rows"],
        seed=SEED,
    )


# Search spaces for the three learners, with in-range defaults for use without tuning.
BOOSTED = Learner(
    name="boosted",
    space={
        "trees": (400, 600),
        "max_depth": (8, 14),
        "learning_rate": (0.01, 0.1),
        "row_share": (0.2, 1.0),
        "column_share": (0.5, 1.0),
        "min_split_gain": None,
        "min_leaf_rows": (5, 12),
    },
    standard={
        "trees": 400,
        "max_depth": 8,
        "learning_rate": 0.1,
        "row_share": 0.8,
        "column_share": 0.5,
        "min_leaf_rows": 12,
    },
    estimator=boosted_trees,
    model_type=GBTRegressionModel,
    grow=boost,
)
FOREST = Learner(
    name="forest",
    space={
        "trees": (150, 400),
        "max_depth": (5, 20),
        "min_split_rows": None,
        "min_leaf_rows": (1, 15),
        "column_share": (0.1, 1.0),
    },
    standard={"trees": 400, "max_depth": 7, "min_leaf_rows": 8, "column_share": 0.3},
    estimator=random_forest,
    model_type=RandomForestRegressionModel,
    grow=bag,
)
# Leaf size and row subsampling regularise the shallow booster in place of the three hyperparameters MLlib lacks.
SHALLOW_SUBSTITUTE_PARAMS = {"min_leaf_rows": (1, 20), "row_share": (0.5, 1.0)}
SHALLOW_BOOSTED = Learner(
    name="shallow_boosted",
    space={
        "trees": (100, 300),
        "max_depth": (2, 8),
        "learning_rate": (0.1, 0.2),
        "leaf_l2": None,
        "split_noise": None,
        "bagging_temperature": None,
        **SHALLOW_SUBSTITUTE_PARAMS,
    },
    standard={"trees": 300, "max_depth": 3, "learning_rate": 0.2},
    estimator=boosted_trees,
    model_type=GBTRegressionModel,
    grow=boost,
)
LEARNERS = (BOOSTED, FOREST, SHALLOW_BOOSTED)


@dataclass(frozen=True)
class Budget:
    """A training budget: the number of tuning trials per learner and optional tree limits keyed by learner name.

    The default is the full budget. A smaller budget does not affect tree depth or the rows and columns used.
    """

    trials: int = 50
    most_trees: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, trials: int = trials, most_trees: int | None = None) -> "Budget":
        """Create a budget with the same optional tree limit for every learner."""
        return cls(
            trials, {learner.name: most_trees for learner in LEARNERS if most_trees}
        )

    def afford(self, learner: Learner, settings: Hyperparameters) -> Hyperparameters:
        """Return the settings with the tree count scaled down so that the top of its search range maps to the limit."""
        _, upper_bound = learner.space["trees"]
        scale = min(1.0, self.most_trees.get(learner.name, upper_bound) / upper_bound)
        return settings | {"trees": max(1, round(settings["trees"] * scale))}

    def standard_settings(self) -> dict[str, Hyperparameters]:
        return {
            learner.name: self.afford(learner, learner.standard) for learner in LEARNERS
        }
