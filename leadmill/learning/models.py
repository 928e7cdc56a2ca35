"""Spark MLlib classifiers shared by the machine learning jobs.

Each training set is augmented with one all-zero example per class. This acts as a weak prior and
prevents training from failing on a new deployment that has no labels or only one class.
"""

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.scratch import materialize

# Tokens are hashed into this many features, so a model's size doesn't depend on the vocabulary.
NUM_HASHED_FEATURES = 2**15

# Prior variance of each weight. The L2 penalty is derived from it and shrinks as the training set grows.
_WEIGHT_VARIANCE = 4.0


def hash_tokens(df: DataFrame) -> DataFrame:
    """Hash the ``tokens`` column into a binary ``features`` vector."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.setBinary(True).transform(df)


def prefix_tokens(prefix: str, words: Column) -> Column:
    """Prepend ``prefix`` to each word so that identical words from different fields stay distinct."""
    return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))


def split_by_time(label_col: str, time_col: str, cutoff: Column) -> Column:
    """Assign ``train`` before the cutoff and ``test`` at or after it, since models score future data."""
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(F.col(time_col) < cutoff, "train")
        .otherwise("test")
    )


def fit_logistic_regression(
    df: DataFrame, num_features: int = NUM_HASHED_FEATURES
) -> LogisticRegressionModel:
    """Fit a model that predicts the boolean ``label`` from ``features``, using only the train split."""
    examples = df.filter("data_split = 'train'").selectExpr(
        "double(label) AS label", "features"
    )
    # The model is serialized to the executors along with the session that trained it, and a session
    # that has used observe() is not serializable. Train in a separate session to avoid this.
    train_df = materialize(
        examples.union(_placeholder_examples(df, 2, num_features)).hint("rebalance"),
        "examples",
        df.sparkSession.newSession(),
    )
    reg_param = 1 / (_WEIGHT_VARIANCE * train_df.count())
    return LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=20
    ).fit(train_df)


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the predicted probability of the positive class."""
    scored = model.transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def fit_naive_bayes(examples: DataFrame, num_classes: int) -> NaiveBayesModel:
    """Fit a model for ``label`` (0 to ``num_classes`` - 1) in one pass, weighting rows by ``weight``."""
    placeholders = _placeholder_examples(
        examples, num_classes, NUM_HASHED_FEATURES
    ).withColumn("weight", F.lit(1.0))
    train_df = examples.select("label", "features", "weight").unionByName(placeholders)
    return NaiveBayes(weightCol="weight", smoothing=0.01).fit(train_df)


def _placeholder_examples(
    df: DataFrame, num_classes: int, num_features: int
) -> DataFrame:
    return df.sparkSession.range(num_classes, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias("features"),
    )
