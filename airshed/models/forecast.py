"""Spark ML random forest pipeline that forecasts AQI from day of week and hour."""

import logging
import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod

from airshed.functions.clock import day_of_week, epoch_day
from airshed.models.binned_forest import fit_binned_forest
from airshed.models.examples import SEED, TREES, WEEK_FEATURES, draw, with_holdout
from airshed.schemas import POINT_COLUMNS
from airshed.session import run_concurrently
from airshed.sources.files import Folder
from airshed.sources.scratch import materialize
from airshed.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# MLlib's maximum tree depth, which is always enough for 168 weekday-hour combinations.
UNLIMITED_DEPTH = 30

_EXAMPLES_PER_TASK = 500_000
_TRIAL_SCHEMA = """
    max_depth INT, fold INT, train_rows BIGINT, test_rows BIGINT, baseline_mse DOUBLE, mse DOUBLE,
    chosen BOOLEAN
"""


class TrainingResult(NamedTuple):
    """A fitted model (None if there was no training data) and its evaluation report."""

    model: PipelineModel | None
    report: DataFrame


class ForestInput(NamedTuple):
    """Assembled training rows, their feature assembler, and the minimum and maximum label."""

    rows: DataFrame
    assembler: VectorAssembler
    lowest: float
    highest: float


def prepare_forest_input(
    examples: DataFrame, feature_cols: Sequence[str]
) -> ForestInput | None:
    """Assemble and materialize ``examples`` for reuse across fits, or return None if empty.

    Bootstrap sampling depends on partitioning and row order, so rows are partitioned and sorted
    deterministically by their content.
    """
    row_count, min_label, max_label = examples.selectExpr(
        "count(*)", "min(aqi)", "max(aqi)"
    ).first()
    if not row_count:
        return None
    # Every task sends statistics for every node, so scale both partition count and partition size.
    num_partitions = 1 + max(
        math.isqrt(row_count) // 64, row_count // _EXAMPLES_PER_TASK
    )
    sorted_df = examples.repartition(
        num_partitions, draw("order")
    ).sortWithinPartitions(draw("order"))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    assembled_df = materialize(assembler.transform(sorted_df).select("features", "aqi"))
    return ForestInput(assembled_df, assembler, min_label, max_label)


def fit_forest(
    training: ForestInput, trees: int = TREES, max_depth: int = UNLIMITED_DEPTH
) -> PipelineModel:
    """Fit a random forest pipeline that adds ``predicted_aqi``, clamped to the training label range."""
    regressor = RandomForestRegressor(
        labelCol="aqi",
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        # Cache each row's node IDs to avoid sending the trees to the executors at every level.
        cacheNodeIds=True,
        seed=SEED,
    )
    clamp_expr = (
        f"least(greatest(prediction, {training.lowest!r}D), {training.highest!r}D)"
    )
    output_sql = f"SELECT * EXCEPT (features, prediction), {clamp_expr} AS predicted_aqi FROM __THIS__"
    return PipelineModel(
        [
            training.assembler,
            regressor.fit(training.rows),
            SQLTransformer(statement=output_sql),
        ]
    )


def train_forecaster(examples: DataFrame) -> TrainingResult:
    """Train on 80% of the examples and score all of them.

    The report contains each example with ``is_test``, its prediction and the holdout ``test_mse``.
    """
    examples = materialize(with_holdout(examples))
    training = prepare_forest_input(examples.filter("NOT is_test"), WEEK_FEATURES)
    if training is None:
        null_double = lit(None).cast("double")
        return TrainingResult(
            None,
            examples.withColumns(
                {"predicted_aqi": null_double, "test_mse": null_double}
            ),
        )

    model = fit_forest(training)
    week_features_df = examples.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "CAST(id DIV 24 + 1 AS INT) AS day_of_week", "CAST(id % 24 AS INT) AS hour"
    )
    predictions_df = broadcast(materialize(model.transform(week_features_df)))
    holdout_df = examples.filter("is_test").join(predictions_df, list(WEEK_FEATURES))
    (test_mse,) = holdout_df.agg(_mean_squared_error(col("predicted_aqi"))).first()
    logger.info("Forecaster's mean squared error on the holdout: %s", test_mse)
    scored_df = examples.join(predictions_df, list(WEEK_FEATURES)).select(
        *examples.columns,
        "predicted_aqi",
        lit(test_mse).cast("double").alias("test_mse"),
    )
    return TrainingResult(model, scored_df)


def _mean_squared_error(prediction: Column) -> Column:
    return avg(F.pow(col("aqi") - prediction, 2))


def save_forecaster(model: PipelineModel, folder: Folder) -> None:
    """Save ``model`` as a new version in ``folder``. Earlier versions stay readable during the write."""
    version_folder = folder / str(max(_versions(folder), default=0) + 1)
    model.save(version_folder.path)
    version_folder.mark("_SAVED")


def load_forecaster(folder: Folder) -> PipelineModel | None:
    """Load the latest fully saved model in ``folder``, or return None if there is none."""
    for version in sorted(_versions(folder), reverse=True):
        if (folder / str(version) / "_SAVED").exists():
            return PipelineModel.load((folder / str(version)).path)
    return None


def _versions(folder: Folder) -> list[int]:
    return [int(name) for name in folder.names() if name.isdigit()]


def forecast_day(
    spark: SparkSession,
    model: PipelineModel | None,
    day: date,
    monday_first: bool = False,
) -> DataFrame:
    """Predict the AQI for each UTC hour of ``day``. Return no rows if ``model`` is None.

    Weekdays are numbered from Sunday, as in training. Set ``monday_first`` for a model trained
    on weekdays numbered from Monday.
    """
    hours_df = spark.range(24, numPartitions=1).select(
        lit(day).alias("date"),
        col("id").cast("int").alias("hour"),
        day_of_week(lit(day), monday_first).alias("day_of_week"),
    )
    if model is None:
        return hours_df.limit(0).withColumn("predicted_aqi", lit(None).cast("double"))
    return model.transform(hours_df)


def select_depth(
    examples: DataFrame,
    depths: Sequence[int] = (2, 5, 10),
    num_folds: int = 3,
    trees: int = TREES,
) -> TrainingResult:
    """Tune the max depth of a grid-wide forest by cross-validation, then refit on all examples.

    Folds are split by day, as hours within a day are correlated and leakage would favour deep trees.
    The report has one row per depth and fold, with the baseline MSE of predicting the training mean.
    Each fold is fitted once at the largest depth and truncated to evaluate the smaller depths.
    """
    spark = examples.sparkSession
    feature_cols = (*WEEK_FEATURES, *POINT_COLUMNS)
    folds_df = materialize(
        examples.withColumn("fold", pmod(epoch_day("dt"), lit(num_folds)))
    )
    fold_stats = folds_df.groupBy("fold").agg(count("*"), F.sum("aqi")).collect()
    if len(fold_stats) < 2:
        return TrainingResult(None, create_empty_df(spark, _TRIAL_SCHEMA))
    total_rows = sum(row[1] for row in fold_stats)
    total_sum = sum(row[2] for row in fold_stats)

    def evaluate_fold(fold: int, test_rows: int, test_sum: float) -> list[dict]:
        train_df = folds_df.filter(col("fold") != fold)
        deepest_model = fit_binned_forest(train_df, feature_cols, trees, max(depths))
        train_rows = total_rows - test_rows

        def evaluate_depth(depth: int) -> dict:
            model = deepest_model.cut_to(depth)
            metrics_df = model.transform(folds_df.filter(col("fold") == fold)).agg(
                _mean_squared_error(lit((total_sum - test_sum) / train_rows)).alias(
                    "baseline_mse"
                ),
                _mean_squared_error(col("predicted_aqi")).alias("mse"),
            )
            counts = {"fold": fold, "train_rows": train_rows, "test_rows": test_rows}
            return {"max_depth": depth, **counts, **metrics_df.first().asDict()}

        return run_concurrently(
            spark, *(partial(evaluate_depth, depth) for depth in depths)
        )

    trials_by_fold = run_concurrently(
        spark, *(partial(evaluate_fold, *row) for row in sorted(fold_stats))
    )
    trials = [trial for depth_trials in zip(*trials_by_fold) for trial in depth_trials]
    best_depth = min(
        sorted(depths),
        key=lambda d: fmean(t["mse"] for t in trials if t["max_depth"] == d),
    )
    report = pa.Table.from_pylist(
        [t | {"chosen": t["max_depth"] == best_depth} for t in trials]
    )
    model = PipelineModel(
        [fit_binned_forest(folds_df, feature_cols, trees, best_depth)]
    )
    return TrainingResult(model, spark.createDataFrame(report, _TRIAL_SCHEMA))
