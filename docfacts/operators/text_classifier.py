"""A linear text classifier on hashed unigrams and bigrams, trained with Spark ML."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.binding import let, with_column_no_pushdown
from docfacts.functions.text import tokens
from docfacts.sources.scratch import checkpoint


def _hash_ngrams(text_column: str) -> Column:
    """Hash each unigram and bigram without building the bigram strings."""
    return let(
        F.transform(tokens(F.col(text_column)), lambda token: F.hash(token)),
        lambda hashes: F.concat(
            hashes, F.transform(hashes, lambda h, i: F.hash(h, F.get(hashes, i + 1)))
        ),
    )


def _with_features(df: DataFrame, text_column: str, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", _hash_ngrams(text_column)))


def train_classifier(
    examples: DataFrame,
    n_classes: int,
    n_features: int = 2**15,
    max_iter: int = 12,
    reg_param: float = 1e-3,
) -> LogisticRegressionModel:
    """Fit a logistic regression model to ``(text, label)`` rows, with labels from 0 to ``n_classes - 1``."""
    # Add one empty text per class so the model covers classes that are missing from the examples.
    placeholders = examples.sparkSession.range(0, n_classes, 1, 1).select(
        F.lit(""), F.col("id")
    )
    training_df = examples.select("text", F.col("label").cast("long")).union(
        placeholders
    )
    # Without standardization, regularization penalizes rare terms such as names the most.
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        standardization=False,
    )
    # Checkpoint because fitting reads its input twice, and again if an executor's cached partitions are lost.
    return estimator.fit(
        checkpoint(
            _with_features(training_df, "text", n_features).select("label", "features")
        )
    )


def with_probabilities(
    df: DataFrame, text_column: str, model: LogisticRegressionModel
) -> DataFrame:
    """Add ``probabilities``, the model's predicted class probabilities for ``text_column``."""
    # Avoid model.transform, which scans all coefficients for each row when they are stored sparsely.
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()

    @F.arrow_udf("array<double>")
    def softmax(features: pa.Array) -> pa.Array:
        feature_indices = features.flatten().to_numpy()
        row_indices = pc.list_parent_indices(features).to_numpy()
        sums = [
            np.bincount(row_indices, class_weights[feature_indices], len(features))
            for class_weights in weights
        ]
        logits = np.stack(sums, axis=1) + intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pa.array(
            (exp_logits / exp_logits.sum(axis=1, keepdims=True)).tolist(),
            pa.list_(pa.float64()),
        )

    # Spark cannot plan a Python UDF whose argument contains nested lambdas, so compute the argument separately.
    indices = F.unwrap_udt("features")["indices"]
    features_df = with_column_no_pushdown(
        _with_features(df, text_column, model.numFeatures), "indices", indices
    )
    return features_df.select(*df.columns, softmax("indices").alias("probabilities"))
