"""Monthly ambulatory surgery center (ASC) payment rates per code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codemill.functions.codes import CODE_LENGTH, looks_like_code
from codemill.functions.drops import drop_month
from codemill.functions.text import matches_fully, trim_white_space
from codemill.layouts import PAYMENT_ADDENDA
from codemill.operators.sheets import read_addenda
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import ASC_SHEET_ROWS, SHEET_CAPS

MONEY_TYPE = "decimal(12,2)"


def build_payment_schedule(sheet_rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Return the maximum rate in addenda AA and BB per code and drop, and its change since the code was last priced.

    A ``rate_count`` above 1 indicates conflicting rates within a drop. The window input is one row per code and month.
    """
    rows = read_addenda(
        sheet_rows, caps, PAYMENT_ADDENDA, ["hcpcs_code", "payment_indicator", "rate"]
    ).data_rows
    rates = rows.filter(
        looks_like_code("hcpcs_code")
        & matches_fully("rate", r"[0-9]{1,9}(\.[0-9]{1,2})?")
    ).select(
        F.lpad(
            F.rtrim(trim_white_space("hcpcs_code"), F.lit("*")), CODE_LENGTH, "0"
        ).alias("hcpcs_code"),
        drop_month().alias("drop_month"),
        F.col("rate").try_cast(MONEY_TYPE).alias("rate"),
        "payment_indicator",
    )
    monthly_rates = (
        rates.filter("drop_month IS NOT NULL")
        .groupBy("hcpcs_code", "drop_month")
        .agg(
            F.max(F.struct("rate", "payment_indicator")).alias("best"),
            F.count_distinct("rate").alias("rate_count"),
        )
    )
    code_window = Window.partitionBy("hcpcs_code").orderBy("drop_month")
    return monthly_rates.select(
        "hcpcs_code",
        "drop_month",
        "best.payment_indicator",
        "best.rate",
        "rate_count",
        F.lag("drop_month").over(code_window).alias("previous_month"),
        F.lag("best.rate").over(code_window).alias("previous_rate"),
    ).withColumn("rate_change", F.expr("rate - previous_rate").cast(MONEY_TYPE))


def write_payment_schedule(
    spark: SparkSession, sheet_rows: str, caps: str, output: str
) -> VersionedTable:
    """Write the payment schedule of all landed monthly drops as Parquet."""

    def write(draft: Draft) -> None:
        rows = ASC_SHEET_ROWS.read(spark, sheet_rows)
        draft.replace(ROWS, build_payment_schedule(rows, SHEET_CAPS.read(spark, caps)))

    run = Run.over(spark, "schedule", [sheet_rows, caps])
    return VersionedTable(spark, f"{output}/payment_schedule").commit(run, write)


def asc_payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's rate in every monthly drop that prices it. The monthly feed itself discards rates."""
    inputs = (table.locate(spark, data_dir) for table in (ASC_SHEET_ROWS, SHEET_CAPS))
    return write_payment_schedule(
        spark, *inputs, create_scratch_dir(spark, "payments")
    ).read()
