"""Arrival checks for file drops: completeness, timeliness and year stamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codemill.functions.drops import drop_month, drop_year_and_month
from codemill.functions.stamps import ROLLOVER_MONTH
from codemill.operators.reshape import union_with_label
from codemill.operators.sheets import read_quarterly
from codemill.sources.tables import ANWEB_SHEET_ROWS, ASC_SHEET_ROWS


def build_drop_calendar(anweb_rows: DataFrame, asc_rows: DataFrame) -> DataFrame:
    """Count total and late workbooks per feed and month, including expected drops that are missing.

    A workbook is late if it arrived after the end of its drop month.
    """
    workbooks = (
        union_with_label("feed", {"anweb": anweb_rows, "asc": asc_rows})
        .groupBy("feed", "path")
        .agg(F.min("received_at").cast("date").alias("arrival"))
        .withColumn("month", F.make_date(*drop_year_and_month(drop_month()), F.lit(1)))
    )
    arrival_stats = F.struct(
        F.count("*").alias("workbooks"),
        F.expr("count_if(arrival > last_day(month))").alias("late"),
        F.min("arrival").alias("first"),
        F.max("arrival").alias("last"),
    )
    next_drop_month = F.lead("month").over(Window.partitionBy("feed").orderBy("month"))
    drops = (
        workbooks.groupBy("feed", "month")
        .agg(arrival_stats.alias("arrivals"))
        .withColumn("following", next_drop_month)
    )
    # Fill calendar gaps by generating a row for each month from this drop until the next one.
    months_expr = "explode(sequence(month, coalesce(add_months(following, -1), month), INTERVAL 1 MONTH)) AS due"
    return (
        drops.selectExpr("*", months_expr)
        .selectExpr("feed", "due", "IF(due = month, arrivals, NULL) AS arrivals")
        .filter("arrivals IS NOT NULL OR feed = 'asc' OR due = trunc(due, 'quarter')")
        .selectExpr(
            "feed",
            "left(string(due), 7) AS drop_month",
            "coalesce(arrivals.workbooks, 0) AS workbook_count",
            "coalesce(arrivals.late, 0) AS late_count",
            "arrivals.first AS first_arrival",
            "arrivals.last AS last_arrival",
        )
    )


def audit_year_stamps(anweb_rows: DataFrame) -> DataFrame:
    """Count quarterly workbooks by drop, stamped year and effective year at arrival.

    The feed stamps rows with the arrival year, but from August onward a publish selects the next year.
    A late-arriving workbook may also be stamped with a year that differs from its drop year.
    """
    arrivals = read_quarterly(anweb_rows, []).data_rows.select(
        "path",
        F.year("received_at").alias("stamped_year"),
        F.expr(
            f"year(received_at) + int(month(received_at) >= {ROLLOVER_MONTH}) AS effective_year"
        ),
    )
    drop_year, _ = drop_year_and_month(F.col("drop_month"))
    return (
        arrivals.distinct()
        .groupBy(drop_month().alias("drop_month"), "stamped_year", "effective_year")
        .agg(F.count("*").alias("workbook_count"))
        .withColumn(
            "stamp_leaves_drop_year",
            (F.col("stamped_year") != drop_year).eqNullSafe(True),
        )
        .withColumn("missed_by_publish", F.expr("stamped_year <> effective_year"))
    )


def drop_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every expected monthly and quarterly drop, showing missing drops and late-arriving files."""
    return build_drop_calendar(
        ANWEB_SHEET_ROWS.load(spark, data_dir), ASC_SHEET_ROWS.load(spark, data_dir)
    )


def year_stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops whose year stamp would exclude them from a publish run on their arrival date."""
    return audit_year_stamps(ANWEB_SHEET_ROWS.load(spark, data_dir))
