"""Predict error codes from the error text for failures reported without a usable code."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.audit.step_reports import label_step_errors
from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.functions.errors import has_failed
from arrearflow.session import checkpoint

# Terms are hashed into this many features, so model size does not grow with the vocabulary.
_NUM_FEATURES = 1 << 13
_SMOOTHING = 0.05


def predict_error_codes(
    step_results: DataFrame, error_types: DataFrame, train_before: datetime
) -> DataFrame:
    """Return a `predicted_code` for each failed step outside the training set.

    The model is naive Bayes over the unigrams and bigrams of the error text. It is trained on
    failures before `train_before` whose code the catalog lists as an error. If the training set
    is empty, all predictions are null.
    """
    failures = step_results.where(has_failed(F.col("error_text")))
    is_labelled = F.col("error_label") != ""
    is_training = is_labelled & (
        F.col("step_started_at") < timestamp_ntz_literal(train_before)
    )
    steps = checkpoint(
        label_step_errors(failures, error_types, "step_started_at", "error_text")
        .withColumn("words", _words(F.col("error_text")))
        .select(
            "step_id",
            "error_code",
            is_training.eqNullSafe(True).alias("is_example"),
            _extract_terms(F.col("words")).alias("terms"),
        )
    )
    train_df = steps.where("is_example")
    inference_df = steps.where(~F.col("is_example"))
    if train_df.isEmpty():
        null_code = F.lit(None).cast("string")
        return inference_df.select(
            "step_id", "error_code", null_code.alias("predicted_code")
        )

    stages = [
        StringIndexer(
            inputCol="error_code", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
    predicted_code = F.lit(list(indexer.labels))[F.col("prediction").cast("int")]
    return classifier.transform(hashing_tf.transform(inference_df)).select(
        "step_id", "error_code", predicted_code.alias("predicted_code")
    )


def _words(text: Column) -> Column:
    """Extract case-folded alphabetic tokens. Digits identify workers and lines, not error types."""
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"\p{L}+"), 0)


def _extract_terms(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )
    return F.array_union(words, bigrams)
