"""The five classifiers of the job, fitted and applied with ``pyspark.ml``.

Label 1.0 (normal) is the positive class throughout.  Feature arrays become
ML vectors only here, with ``array_to_vector``.  SVM and logistic regression
report raw scores (threshold cleared); tree, forest and naive Bayes report
hard predictions.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import PREDICTING_MODELS, SCORING_MODELS, SPLIT_SEED

MODEL_NAMES = SCORING_MODELS + PREDICTING_MODELS


def estimator(name: str, seed: int = SPLIT_SEED):
    """The configured estimator for a model name."""
    common = dict(featuresCol="_vector", labelCol="label")
    if name == "svm":
        # Hinge loss, 100 iterations, L2 0.01, no intercept, no scaling.
        return LinearSVC(maxIter=100, regParam=0.01, fitIntercept=False, standardization=False, **common)
    if name == "logistic":
        # Two classes, no penalty, no intercept.
        return LogisticRegression(family="binomial", maxIter=100, regParam=0.0, fitIntercept=False, **common)
    if name == "tree":
        return DecisionTreeClassifier(impurity="gini", maxDepth=10, maxBins=32, seed=seed, **common)
    if name == "forest":
        return RandomForestClassifier(numTrees=13, featureSubsetStrategy="sqrt", impurity="gini",
                                      maxDepth=10, maxBins=32, seed=seed, **common)
    if name == "bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


def as_vectors(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Adds the ML vector column the estimators read."""
    return df.withColumn("_vector", array_to_vector(F.col(features_col)))


def fit(name: str, train: DataFrame, features_col: str = "features", seed: int = SPLIT_SEED, penalty: float | None = None):
    """Fit one model on train rows with ``label`` and an array features column; ``penalty`` replaces its L2 penalty."""
    configured = estimator(name, seed)
    if penalty is not None:
        configured.setRegParam(penalty)
    return configured.fit(as_vectors(train, features_col))


def score(model, rows: DataFrame, name: str, features_col: str = "features") -> DataFrame:
    """Raw score per row: the SVM margin or the logistic probability of 1.0."""
    out = model.transform(as_vectors(rows, features_col))
    source = "rawPrediction" if name == "svm" else "probability"
    raw = vector_to_array(F.col(source))
    return out.withColumn("score", F.get(raw, 1)).drop("_vector", "rawPrediction", "probability", "prediction")


def predict(model, rows: DataFrame, features_col: str = "features", with_margin: bool = False) -> DataFrame:
    """Hard prediction per row; ``with_margin`` adds raw score of 1.0 minus that of 0.0."""
    out = model.transform(as_vectors(rows, features_col))
    if with_margin:
        raw = vector_to_array(F.col("rawPrediction"))
        out = out.withColumn("margin", F.get(raw, 1) - F.get(raw, 0))
    return out.drop("_vector", "rawPrediction", "probability")
