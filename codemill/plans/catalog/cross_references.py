"""Cross-references between codes: broken references, replacement chains and families of connected codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.dates import real_date
from codemill.layouts import QUARTERLY_FIELDS
from codemill.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_terminal_nodes,
)
from codemill.operators.joins import lookup, flag_matches
from codemill.operators.reshape import count_duplicates, max_row_per_key
from codemill.plans import defaults
from codemill.plans.raw_views import revisions
from codemill.session import checkpoint
from codemill.sources.tables import RAW_ANWEB_CODES

XREF_COLUMNS = tuple(field for field in QUARTERLY_FIELDS if field.startswith("xref"))


def cross_references(raw_anweb: DataFrame) -> DataFrame:
    """Explode the cross-reference columns into (``hcpcs_code``, ``target_code``) pairs, keeping duplicates."""
    references = raw_anweb.select(
        "hcpcs_code", F.explode(F.array(*XREF_COLUMNS)).alias("target_code")
    )
    return references.filter("hcpcs_code <> '' AND target_code <> ''")


def find_broken_references(raw_anweb: DataFrame, as_of: date) -> DataFrame:
    """Return self-references and references to codes that are unknown or were terminated before ``as_of``."""
    targets = raw_anweb.groupBy(F.col("hcpcs_code").alias("target_code")).agg(
        F.lit(True).alias("known"), F.max(real_date("term_dt")).alias("last_day")
    )
    problem = (
        F.when(F.col("hcpcs_code") == F.col("target_code"), "self")
        .when(F.isnull("known"), "unknown")
        .when(F.col("last_day") < as_of, "ended")
    )
    return (
        lookup(cross_references(raw_anweb).distinct(), targets, ["target_code"])
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "hcpcs_code",
            "target_code",
            "problem",
            "IF(problem = 'ended', last_day, NULL) AS target_term_dt",
        )
    )


def resolve_replacements(raw_anweb: DataFrame) -> DataFrame:
    """Return each replaced code with its latest ``successor`` and the final code in its replacement chain."""
    replacements = revisions(
        raw_anweb.filter("hcpcs_code <> '' AND xref1 <> ''"), "xref1"
    )
    latest_replacements = max_row_per_key(
        replacements, ["hcpcs_code"], ["load_year", "act_eff_dt", "xref1"]
    )
    chains = find_terminal_nodes(
        latest_replacements.selectExpr("hcpcs_code AS node", "xref1 AS successor")
    )
    return flag_matches(
        chains, raw_anweb.selectExpr("hcpcs_code AS final"), ["final"], "known"
    ).selectExpr(
        "node AS hcpcs_code",
        "successor",
        "final AS final_code",
        "int(hops) AS hops",
        "CASE WHEN final IS NULL THEN 'circular' WHEN known THEN 'resolved' ELSE 'dangling' END AS outcome",
    )


def group_into_families(raw_anweb: DataFrame) -> DataFrame:
    """Return each linked code with its link count and the minimum code and size of its family (connected component)."""
    edges = checkpoint(
        symmetrize_edges(cross_references(raw_anweb).toDF("node", "neighbour"))
    )
    components = checkpoint(connected_components(edges))
    families = components.groupBy("component").agg(
        F.min("node").alias("family_code"), F.count("*").alias("family_size")
    )
    nodes_with_degree = components.join(
        count_duplicates(edges.select("node"), "link_count"), "node"
    )
    return lookup(nodes_with_degree, families, ["component"]).selectExpr(
        "node AS hcpcs_code", "family_code", "family_size", "link_count"
    )


def broken_cross_references(
    spark: SparkSession, data_dir: str, as_of: date = defaults.PUBLISH_DATE
) -> DataFrame:
    """Return each broken cross-reference with the reason it is invalid."""
    return find_broken_references(RAW_ANWEB_CODES.load(spark, data_dir), as_of)


def replacement_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current replacement for each replaced code."""
    return resolve_replacements(RAW_ANWEB_CODES.load(spark, data_dir))


def cross_reference_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code families, which are the connected components of the undirected cross-reference graph."""
    return group_into_families(RAW_ANWEB_CODES.load(spark, data_dir))
