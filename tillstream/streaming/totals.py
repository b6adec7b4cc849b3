"""Running totals stored in a table instead of streaming state, with idempotent batch updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_sum, when

from tillstream.operators.frames import union_all
from tillstream.scratch import materialize
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import Table, TableSpec


def aggregate_totals_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the maximum of each timestamp column and the sum of each numeric column per key.

    A sum is null if it overflows or any input is null, so an overflowed total stays null.
    """

    def agg_expr(name: str, dtype: str) -> Column:
        if dtype == "timestamp":
            return F.max(name)
        return when(count(name) == count("*"), try_sum(name))

    value_columns = {
        name: dtype for name, dtype in spec.columns.items() if name not in spec.keys
    }
    return df.groupBy(*spec.keys).agg(
        *[agg_expr(*item).alias(item[0]) for item in value_columns.items()]
    )


def add_to_totals(table: Table, df: DataFrame, batch: Batch) -> None:
    """Add `df` to the running totals in `table`, unless `batch` is already committed.

    Only partitions that may contain the keys in `df` are read.
    """
    manifest = table.manifest()
    if manifest.includes(batch):
        return
    totals = aggregate_totals_by_key(df, table.spec)
    if manifest.folders:
        increments = materialize(totals)
        totals = aggregate_totals_by_key(
            union_all([table.last_writes(increments), increments]), table.spec
        )
    table.upsert(totals, batch)
