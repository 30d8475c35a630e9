"""Naive Bayes classifier that predicts an entry's type from its other columns."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    split,
    substring_index,
    when,
)

from redletter.functions.dates import parse_date, weekday_index
from redletter.functions.planning import constant_array
from redletter.functions.text import day_offset, standardise, strip
from redletter.functions.values import parse_flag
from redletter.model import TYPES
from redletter.operators.cleaning import all_present
from redletter.sources.scratch import materialise

log = logging.getLogger(__name__)

# Feature hashing fixes the number of weights per type, regardless of vocabulary size.
_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.001


def predict_types(raw_df: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict the type for rows where it is missing and for a holdout set of labelled rows.

    A labelled row is held out if its ``row_no`` is a multiple of ``hold_out_every``; the remaining
    labelled rows form the training set. The holdout accuracy is logged.
    """
    parsed_df = raw_df.withColumns(
        {
            "actual_type": standardise(col("type")),
            "description": coalesce("description", lit("")),
            "weekday": weekday_index(parse_date(col("date"))),
            "moved": parse_flag(col("transferred")),
        }
    )
    is_labelled = col("actual_type").isin(*TYPES)
    is_holdout = col("row_no") % hold_out_every == 0
    training_counts_df = materialise(
        _aggregate_training_counts(parsed_df.filter(~is_holdout)), "evidence"
    ).filter(is_labelled)
    scoring_df = parsed_df.filter(
        ~all_present(raw_df, ["type"]) | (is_holdout & is_labelled)
    )
    scored_df = _fit_and_predict(training_counts_df, scoring_df).select(
        "row_no",
        when(is_labelled, col("actual_type")).alias("actual_type"),
        "predicted_type",
    )
    predictions_df = materialise(scored_df, "predictions")
    log.info("accuracy on held-out rows: %s", accuracy(predictions_df))
    return predictions_df


def accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of holdout rows predicted correctly, or None if the holdout is empty."""
    is_correct = col("actual_type") == col("predicted_type")
    return predictions_df.agg(avg(is_correct.cast("int"))).first()[0]


def _aggregate_training_counts(training_df: DataFrame) -> DataFrame:
    """Count rows per (type, description) and per (type, weekday, transferred flag).

    Naive Bayes only sums feature counts per type, so training on these aggregates is equivalent to
    training on the rows, and avoids tokenising the same description for every row.
    """
    grouping_sets = [
        ["actual_type", "description"],
        ["actual_type", "weekday", "moved"],
    ]
    return training_df.groupingSets(
        grouping_sets, "actual_type", "description", "weekday", "moved"
    ).count()


def _fit_and_predict(training_counts_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    classes = sorted(
        row.actual_type
        for row in training_counts_df.select("actual_type").distinct().collect()
    )
    if not classes:
        return scoring_df.withColumn("predicted_type", lit(None).cast("string"))
    label = array_position(constant_array(classes), col("actual_type")) - 1
    classifier = NaiveBayes(smoothing=_SMOOTHING, weightCol="count")
    model = classifier.fit(
        _with_features(training_counts_df).withColumn("label", label)
    )
    predicted_type = get(constant_array(classes), col("prediction").cast("int"))
    return model.transform(_with_features(scoring_df)).withColumn(
        "predicted_type", predicted_type
    )


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="clues", outputCol="features"
    )
    text_df = df.withColumn("text", lower(strip(col("description"))))
    return hashing_tf.transform(
        text_df.withColumn("clues", _feature_tokens(col("text")))
    )


def _feature_tokens(text: Column) -> Column:
    """Return the distinct words in the text plus a ``name=value`` token per non-null feature."""
    features = {
        "opens": substring_index(text, " ", 1),
        "closes": substring_index(text, " ", -1),
        "offset": when(text.isNotNull(), day_offset(text).isNotNull()),
        "weekday": col("weekday"),
        "moved": col("moved"),
    }
    tokens = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    ]
    words = coalesce(split(text, " "), constant_array([]))
    return array_except(concat(array(*tokens), words), constant_array([None]))
