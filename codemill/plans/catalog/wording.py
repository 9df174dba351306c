"""Compare the descriptor list with the descriptions in the quarterly table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import is_procedure_code
from codemill.functions.text import ascii_lower, normalize_white_space, word_set
from codemill.operators.joins import lookup
from codemill.operators.reshape import max_row_per_key
from codemill.operators.similarity import find_best_matches
from codemill.plans.raw_views import get_dated_revisions
from codemill.sources.tables import RAW_ANWEB_CODES, RAW_DESCRIPTORS

MIN_SIMILARITY = Fraction(3, 5)


def find_descriptor_mismatches(
    descriptors: DataFrame, raw_anweb: DataFrame
) -> DataFrame:
    """Return the descriptors that differ from their code's latest description after normalizing case and whitespace."""
    revisions = get_dated_revisions(raw_anweb, "short_description").filter(
        "short_description IS NOT NULL"
    )
    latest = max_row_per_key(
        revisions, ["hcpcs_code"], ["load_year", "act_eff_dt", "short_description"]
    )
    latest = latest.selectExpr("hcpcs_code AS hcpc", "short_description")
    pairs = lookup(descriptors.distinct(), latest, ["hcpc"], "inner")
    actual, expected = (
        normalize_white_space(ascii_lower(name))
        for name in ("descriptor", "short_description")
    )
    return pairs.filter(actual != expected).withColumn(
        "edit_distance", F.levenshtein(actual, expected)
    )


def propose_codes(
    descriptors: DataFrame, raw_anweb: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Fuzzy-match each descriptor without a code to the code whose description has the highest word-set similarity."""
    uncoded = (
        descriptors.filter("hcpc IS NULL OR hcpc = ''").select("descriptor").distinct()
    )
    uncoded = uncoded.withColumn("words", word_set("descriptor"))
    valid_codes = raw_anweb.filter(
        is_procedure_code("hcpcs_code") & F.isnotnull("short_description")
    )
    candidates = (
        valid_codes.select("hcpcs_code", "short_description")
        .distinct()
        .select(
            F.struct("hcpcs_code", "short_description").alias("candidate"),
            word_set("short_description").alias("words"),
        )
    )
    matches = find_best_matches(uncoded, candidates, threshold)
    return lookup(uncoded, matches, ["words"], "inner").select(
        "descriptor", "candidate.*", "similarity"
    )


def descriptor_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outdated or modified descriptors in the database list, each with its edit distance."""
    return find_descriptor_mismatches(
        RAW_DESCRIPTORS.load(spark, data_dir), RAW_ANWEB_CODES.load(spark, data_dir)
    )


def uncoded_descriptor_matches(
    spark: SparkSession, data_dir: str, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Suggest a code for each descriptor that is missing one, if a match meets the similarity threshold."""
    return propose_codes(
        RAW_DESCRIPTORS.load(spark, data_dir),
        RAW_ANWEB_CODES.load(spark, data_dir),
        threshold,
    )
