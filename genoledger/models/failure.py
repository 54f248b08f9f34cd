"""Predict which samples will miss the coverage target, using features known before sequencing."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import number
from genoledger.functions.ids import core_id
from genoledger.models.holdout import is_held_out
from genoledger.operators.spreading import with_column_evaluated_once
from genoledger.samples import get_latest_sheet_rows
from genoledger.schema import PASSING_COVERAGE
from genoledger.storage.workspace import checkpoint

# A PCR does not run for more cycles than this, so a higher CT value is a data entry error.
MAX_CT = 50
TYPICAL_CT = 25

_CATEGORICAL_COLUMNS = ["prep_method", "sample_type"]

# Feature hashing keeps the model size fixed, however many spellings the sheet has for a method or type.
_NUM_FEATURES = 1024


def predict_failure_risks(
    assigned_sheet: DataFrame, aligned_metrics: DataFrame
) -> DataFrame:
    """Return each assigned sample with its ``failed`` label, if known, and its ``risk`` from logistic regression.

    The model is trained on the CT value, preparation method and sample type of the samples that are not held out.
    """
    samples = checkpoint(_build_labelled_samples(assigned_sheet, aligned_metrics))
    train_filter = "failed IS NOT NULL AND NOT held_out"
    num_failed, num_train = (
        samples.filter(train_filter).selectExpr("count_if(failed)", "count(*)").first()
    )
    if num_failed in (0, num_train):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return samples.select(
            "sample_id",
            "failed",
            "held_out",
            F.lit((num_failed + 1) / (num_train + 2)).alias("risk"),
        )

    input_cols = ["ct", "ct_known", *_CATEGORICAL_COLUMNS]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_FEATURES
    )
    train_data = (
        samples.filter(train_filter)
        .groupBy(*input_cols, F.col("failed").cast("double").alias("label"))
        .count()
    )
    model = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4).fit(
        checkpoint(hasher.transform(train_data))
    )
    return _with_risk(hasher.transform(samples), model).select(
        "sample_id", "failed", "held_out", "risk"
    )


def _with_risk(samples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``risk`` by applying the model's coefficients to ``features``.

    The model itself cannot be sent to executors: its training summary references the session, which is no longer
    serializable once any job has observed metrics in it.
    """
    weights = model.coefficients.toArray()
    nonzero_indices = weights.nonzero()[0]
    terms = F.zip_with(
        F.lit(nonzero_indices.tolist()).cast("array<int>"),
        F.lit(weights[nonzero_indices].tolist()).cast("array<double>"),
        lambda index, weight: F.col("inputs")[index] * weight,
    )
    log_odds = (
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) + model.intercept
    )
    dense = with_column_evaluated_once(
        samples.withColumn("features", vector_to_array(F.col("features"))),
        "inputs",
        "features",
    )
    return dense.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def _build_labelled_samples(
    assigned_sheet: DataFrame, aligned_metrics: DataFrame
) -> DataFrame:
    failed = (F.max(number("coverage")) < PASSING_COVERAGE).alias("failed")
    return (
        get_latest_sheet_rows(assigned_sheet, "ct_value", *_CATEGORICAL_COLUMNS)
        .filter("sample_id != ''")
        .withColumn("ct_value", number("ct_value"))
        .withColumn(
            "ct_known",
            F.expr(f"coalesce(ct_value > 0 AND ct_value <= {MAX_CT}, false)"),
        )
        .withColumns(
            {
                "ct": F.expr(f"IF(ct_known, ct_value - {TYPICAL_CT}, 0)"),
                "held_out": is_held_out(),
            }
        )
        .join(
            aligned_metrics.groupBy(core_id().alias("sample_id")).agg(failed),
            "sample_id",
            "left",
        )
    )
