"""Model-based imputation of missing scores, as an alternative to the global mean.

The prediction is a ridge regression on year, popularity, genres and countries, plus a director
effect: the shrunk mean residual of the movie's first-listed director. Movies are hashed into folds
by id and each is scored by a model trained on the other folds, so the error on rated movies is an
out-of-sample estimate of the error on unrated ones.
"""

import logging
from functools import partial

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from reelgauge.operators.cleaning import UNKNOWN, fill_missing, split_delimited
from reelgauge.operators.joins import with_group_aggregates
from reelgauge.plans.movies.cleaning import positive_score_or_null, has_valid_year
from reelgauge.session import run_concurrently
from reelgauge.sources.scratch import cached, materialise, release
from reelgauge.sources.tables import write_table

log = logging.getLogger(__name__)

_TAG_HASH_BUCKETS = 512
# Both penalties are pseudo-counts: an effect is shrunk as if that many extra movies had zero effect.
_TAG_PENALTY = 3.0
_DIRECTOR_PENALTY = 4.0


def _with_features(movies_df: DataFrame) -> DataFrame:
    def build_tags(name: str) -> Column:
        return transform(
            split_delimited(name), lambda item: concat(lit(f"{name}/"), item)
        )

    numeric_features = {"decades": (col("year") - 2000) / 10}
    for name in ("rating_count", "collect_count"):
        numeric_features[f"log_{name}"] = log1p(greatest(name, lit(0)))
        numeric_features[f"no_{name}"] = col(name).isNull().cast("double")
    tags = concat(build_tags("genres"), build_tags("countries"))
    hashing_tf = HashingTF(
        inputCol="tags", outputCol="slots", numFeatures=_TAG_HASH_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "slots"], outputCol="features"
    )
    return assembler.transform(
        hashing_tf.transform(movies_df.withColumns({**numeric_features, "tags": tags}))
    )


def _with_fold_predictions(
    movies_df: DataFrame, training_sizes: list[int]
) -> DataFrame:
    """Add `regressions`, where element k is predicted by the model trained without fold k."""
    features_df = _with_features(movies_df)
    trainable_folds = [fold for fold, size in enumerate(training_sizes) if size]
    training_df = features_df.filter(col("score").isNotNull()).select(
        "fold", "features", "score"
    )

    def fit_fold_model(fold: int) -> LinearRegressionModel:
        ridge = LinearRegression(
            labelCol="score",
            predictionCol=f"without_{fold}",
            solver="normal",
            standardization=False,
            regParam=_TAG_PENALTY / training_sizes[fold],
        )
        return ridge.fit(training_df.filter(col("fold") != fold))

    with cached(training_df):
        for model in run_concurrently(
            movies_df.sparkSession,
            [partial(fit_fold_model, fold) for fold in trainable_folds],
        ):
            features_df = model.transform(features_df)
    prediction_cols = [
        col(f"without_{fold}") if size else lit(0.0)
        for fold, size in enumerate(training_sizes)
    ]
    return features_df.select(
        *movies_df.columns, array(*prediction_cols).alias("regressions")
    )


def _with_director_effects(movies_df: DataFrame, num_folds: int) -> DataFrame:
    """Add `effects`, where element k is the director's shrunk mean residual excluding fold k."""

    def compute_effect(fold: int) -> Column:
        residual = when(col("fold") != fold, col("score") - col("regressions")[fold])
        return coalesce(F.sum(residual), lit(0.0)) / (
            count(residual) + _DIRECTOR_PENALTY
        )

    effects = array(*map(compute_effect, range(num_folds))).alias("effects")
    return with_group_aggregates(movies_df, "director", effects)


def _collect_fold_stats(movies_df: DataFrame, num_folds: int) -> list[Row]:
    """Collect the count and range of each fold's training scores, using the global range if empty."""

    def compute_training_stats(fold: int) -> Column:
        training_score = when(col("fold") != fold, col("score"))
        return struct(
            count(training_score).alias("size"),
            coalesce(F.min(training_score), F.min("score"), lit(0.0)).alias("lowest"),
            coalesce(F.max(training_score), F.max("score"), lit(0.0)).alias("highest"),
        )

    return list(movies_df.agg(*map(compute_training_stats, range(num_folds))).first())


def compute_held_out_rmse(predictions_df: DataFrame) -> Row:
    """Compute the RMSE on rated movies for the model (`model`) and the mean baseline (`mean`)."""
    error = col("predicted") - positive_score_or_null()
    return predictions_df.agg(
        sqrt(avg(error * error)).alias("model"),
        stddev_pop(positive_score_or_null()).alias("mean"),
    ).first()


def impute_ratings(typed_df: DataFrame, path: str, num_folds: int = 4) -> DataFrame:
    """Write the `predicted` score and imputed `rating_filled` for every movie with a valid year.

    Predictions are clipped to the range of the known scores, and are 0 if there are none.
    """
    valid_df = typed_df.filter(has_valid_year()).drop(
        "title", "original_title", "summary"
    )
    movies_df = valid_df.withColumns(
        {
            "score": positive_score_or_null(),
            "director": coalesce(get(split_delimited("directors"), 0), lit(UNKNOWN)),
            "fold": pmod(xxhash64(trim("movie_id")), num_folds).cast("int"),
        }
    )
    movies_df = materialise(movies_df, "movies-in-folds")
    fold_stats = _collect_fold_stats(movies_df, num_folds)
    regression_df = _with_fold_predictions(
        movies_df, [stats["size"] for stats in fold_stats]
    )
    regression_df = materialise(
        regression_df.drop("genres", "countries", "directors"), "regressed"
    )
    release(movies_df)

    def get_fold_value(values: Column | str) -> Column:
        return get(values, col("fold"))

    min_score, max_score = (
        get_fold_value(lit([stats[bound] for stats in fold_stats]))
        for bound in ("lowest", "highest")
    )
    predicted = least(
        greatest(get_fold_value("regressions") + get_fold_value("effects"), min_score),
        max_score,
    )
    predictions_df = _with_director_effects(regression_df, num_folds).select(
        "movie_id",
        "year",
        "rating_score",
        predicted.alias("predicted"),
        fill_missing(col("rating_score"), predicted).alias("rating_filled"),
    )
    predictions_df = write_table(predictions_df, path)
    release(regression_df)
    log.info(
        "held-out error of the rating model: %s; of the mean: %s",
        *compute_held_out_rmse(predictions_df),
    )
    return predictions_df
