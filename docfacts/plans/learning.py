"""Train page and risk category classifiers on historical results, then save and apply them."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.labels import leading_category
from docfacts.operators.text_classifier import train_classifier, with_probabilities
from docfacts.schemas import RISK_CATEGORIES


def train_page_model(pages: DataFrame, model_dir: str) -> None:
    """Train and save a model predicting ``service_label`` from ``page_text``, using labeled rows."""
    training_df = pages.filter(F.col("service_label").isNotNull()).select(
        F.col("page_text").alias("text"), F.col("service_label").alias("label")
    )
    train_classifier(training_df, n_classes=2).save(model_dir)


def score_pages(pages: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``score`` (0 to 1) and a ``predicted`` flag for scores of at least 0.5."""
    scored_df = with_probabilities(
        pages, "page_text", LogisticRegressionModel.load(model_dir)
    )
    score = F.col("probabilities")[1]
    return scored_df.select(
        *pages.columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )


def train_category_model(descriptions: DataFrame, model_dir: str) -> None:
    """Train and save a model predicting ``known_category`` from ``risk_description``, using labeled rows."""
    label = F.array_position(F.lit(list(RISK_CATEGORIES)), F.col("known_category")) - 1
    training_df = descriptions.filter(F.col("known_category").isNotNull()).select(
        F.col("risk_description").alias("text"), label.alias("label")
    )
    train_classifier(training_df, n_classes=len(RISK_CATEGORIES)).save(model_dir)


def propose_categories(descriptions: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_category`` and its probability as ``confidence``."""
    scored_df = with_probabilities(
        descriptions, "risk_description", LogisticRegressionModel.load(model_dir)
    )
    return scored_df.select(
        *descriptions.columns,
        leading_category(F.col("probabilities")).alias("predicted_category"),
        F.array_max("probabilities").alias("confidence"),
    )
