"""Predict the service class of new and unclassified codes, training on the descriptions of older codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.dates import real_date
from codemill.functions.text import word_set
from codemill.operators.classify import learn_word_weights, predict_labels
from codemill.operators.reshape import max_row_per_key
from codemill.plans import defaults
from codemill.session import checkpoint
from codemill.sources.tables import RAW_ANWEB_CODES


def build_training_examples(raw_anweb: DataFrame) -> DataFrame:
    """Return one example per code: its latest add date, with that row's long description and service class."""
    df = raw_anweb.select(
        "hcpcs_code", real_date("add_dt").alias("add_dt"), "long_description", "betos"
    )
    valid_rows = df.filter(
        "hcpcs_code IS NOT NULL AND long_description IS NOT NULL AND add_dt IS NOT NULL"
    )
    return max_row_per_key(
        valid_rows, ["hcpcs_code"], ["add_dt", "long_description", "betos"]
    )


def predict_service_classes(raw_anweb: DataFrame, train_before: date) -> DataFrame:
    """Train on the labeled codes added before ``train_before`` and predict the class of all other codes."""
    examples = checkpoint(build_training_examples(raw_anweb)).withColumn(
        "words", word_set("long_description")
    )
    is_training = (F.col("add_dt") < train_before) & F.isnotnull("betos")
    weights = learn_word_weights(
        examples.filter(is_training).selectExpr("betos AS label", "words")
    )
    scoring_set = examples.filter(~is_training).selectExpr(
        "hcpcs_code", "betos AS known_betos", "words"
    )
    return predict_labels(scoring_set, weights).withColumnsRenamed(
        {"label": "predicted_betos", "probability": "confidence"}
    )


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Compute actual and predicted code counts, precision and recall for each service class."""
    unpivoted = predictions.filter(
        "known_betos IS NOT NULL AND predicted_betos IS NOT NULL"
    ).selectExpr(
        "stack(2, known_betos, true, predicted_betos, false) AS (betos, known)",
        "known_betos = predicted_betos AS hit",
    )
    counts = unpivoted.groupBy("betos").agg(
        F.expr("count_if(known) AS known_codes"),
        F.expr("count_if(NOT known) AS predicted_codes"),
        F.expr("count_if(known AND hit) AS hits"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(hits, predicted_codes) AS precision",
        "try_divide(hits, known_codes) AS recall",
    )


def service_class_prediction(
    spark: SparkSession, data_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted service class of each newer or unclassified code, with its actual class if known."""
    return predict_service_classes(RAW_ANWEB_CODES.load(spark, data_dir), train_before)


def service_class_accuracy(
    spark: SparkSession, data_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Return precision and recall per service class, using the newer labeled codes as the holdout set."""
    return score_predictions(service_class_prediction(spark, data_dir, train_before))
