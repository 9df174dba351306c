"""Filter a long history to the rows of a few workbooks without shuffling the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codemill.functions.drops import DROP_COLUMNS, drop_month, in_drops
from codemill.operators.joins import lookup
from codemill.session import checkpoint_with_metric

_NO_DROP = ""


class Workbooks:
    """A checkpointed workbook list with one row per ``path``, and its distinct ``drops`` (at most one per month)."""

    def __init__(self, workbooks: DataFrame):
        self.listed, self.drops = checkpoint_with_metric(
            workbooks, F.collect_set(F.coalesce(drop_month(), F.lit(_NO_DROP)))
        )

    def __bool__(self) -> bool:
        return bool(self.drops)

    def rows_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to these workbooks.

        Other drops are filtered out in the scan, with partition pruning if the rows are partitioned by drop.
        Spark knows the size of the list, and shuffles the remaining rows only if it is too large to broadcast.
        """
        drop_months = sorted(set(self.drops) - {_NO_DROP})
        rows = rows.filter(
            in_drops(drop_months) | F.isnull(drop_month())
            if _NO_DROP in self.drops
            else in_drops(drop_months)
        )
        if set(DROP_COLUMNS) <= set(rows.columns):
            rows = rows.filter(
                F.format_string("%04d-%02d", *DROP_COLUMNS).isin(drop_months)
                | F.isnull(DROP_COLUMNS[0])
            )
        return lookup(rows, self.listed.select("path"), ["path"], "inner")
