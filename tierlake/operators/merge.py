"""MERGE (matched update) and DELETE on versioned tables, as joins and filters.

Both write a new snapshot (copy-on-write). In a table that is partitioned by one
column, the partitions with affected rows are found first, and only these are
written again; any other table is rewritten whole, in parallel. Row counts
are taken with ``observe`` during the write, not by a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.sources.lake import VersionedTable, in_partitions


class MergeConflict(ValueError):
    """A target row matches more than one source row."""

    def __init__(self, conflict_keys: int):
        super().__init__(f"{conflict_keys} target keys match more than one source row")
        self.conflict_keys = conflict_keys


@dataclass
class MergeResult:
    failed: bool
    updated_rows: int
    conflict_keys: int


def source_conflicts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Distinct target keys matched by two or more source rows (NULL never matches).

    Source rows are counted per key with partial aggregation before the
    semi join with the target keys, so repeated keys never multiply rows.
    """
    multi = (source.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("source_rows"))
             .where(F.col("source_rows") >= 2))
    return multi.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def affected_partitions(table: VersionedTable, affected: DataFrame) -> list | None:
    """Partitions (their values as text) that hold the affected rows of a table; None if it isn't partitioned by one column.

    Their number is that of the table's folders at most, however many rows are affected.
    """
    column = table.partition_column()
    return None if column is None else [row[0] for row in affected.select(F.col(column).cast("string")).distinct().collect()]


def within_partitions(table: VersionedTable, rows: DataFrame, partitions: list | None) -> DataFrame:
    """The rows of the given partitions, or all rows for None. Spark skips the folders of the others."""
    return rows if partitions is None else rows.where(in_partitions(F.col(table.partition_column()), partitions))


def merge_update(table: VersionedTable, source: DataFrame, key: str,
                 assignments: dict[str, str]) -> MergeResult:
    """MERGE INTO table USING source ON key WHEN MATCHED THEN UPDATE SET col = source.col.

    Unmatched target rows stay, unmatched source rows are ignored, a NULL
    source value is written as NULL. When any target row would match two or
    more source rows the merge fails before writing anything.
    """
    target = table.read()
    conflicts = source_conflicts(target, source, key).count()
    if conflicts:
        raise MergeConflict(conflicts)
    src = source.where(F.col(key).isNotNull()).select(
        F.col(key), F.lit(True).alias("_matched"),
        *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()])
    partitions = affected_partitions(table, target.join(src, key, "left_semi"))
    if partitions == []:
        return MergeResult(False, 0, 0)
    joined = within_partitions(table, target, partitions).join(src, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    updated = joined.select(*[
        (F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
         if c in assignments else F.col(c)) for c in target.columns], matched.alias("_matched"))
    metrics = table.commit(updated, event="overwrite", partitions=partitions, observe=[
        F.sum(F.col("_matched").cast("long")).alias("updated-rows")])
    return MergeResult(False, int(metrics.get("updated-rows") or 0), 0)


def try_merge_update(table: VersionedTable, source: DataFrame, key: str,
                     assignments: dict[str, str]) -> MergeResult:
    try:
        return merge_update(table, source, key, assignments)
    except MergeConflict as err:
        return MergeResult(True, 0, err.conflict_keys)


def delete_where(table: VersionedTable, predicate: Column, summary: dict | None = None) -> int:
    """Remove rows where ``predicate`` is true; rows where it is false or NULL stay. Returns how many stay."""
    df = table.read()
    doomed = F.coalesce(predicate, F.lit(False))
    partitions = affected_partitions(table, df.where(doomed))
    if partitions != []:
        metrics = table.commit(within_partitions(table, df, partitions).where(~doomed), event="delete",
                               summary=summary, partitions=partitions)
        if partitions is None:
            return int(metrics["total-records"])
    return table.read().count()
