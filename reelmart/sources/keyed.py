"""Upserts and deletes on a stored table, with cost proportional to the change size rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reelmart.operators.grouping import get_latest_per_key
from reelmart.sources.store import FULL_TABLE_PART, TableStore, Transaction


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with a unique, non-null key, stored as a base snapshot plus patches.

    Reads apply the patches to the base. When there are more than `max_patches`, they are compacted into one;
    the table is fully rewritten only if they have also reached `rewrite_share` of the base size. All data is
    sorted by key, so selective key filters skip most Parquet pages.
    """

    name: str
    key: Sequence[str]
    max_patches: int = 16
    rewrite_share: float = 0.2

    def in_key_order(self, df: DataFrame) -> DataFrame:
        """Sort `df` by key, as expected for a full table write."""
        return df.orderBy(*self.key)

    def read(
        self, store: TableStore | Transaction, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows matching `key_filter`.

        The filter is applied before row versions are merged, so filtering on non-key columns can return stale rows.
        """
        table = store.tables[self.name]
        base_df = table.read(store.spark, [FULL_TABLE_PART]).filter(key_filter)
        if len(table.parts) == 1:
            return base_df
        patches_df = self._patches(store, key_filter)
        unchanged_df = base_df.join(patches_df, list(self.key), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            patches_df.filter("NOT _removed").select(*base_df.columns)
        )

    def patch(
        self, txn: Transaction, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Apply `upserts` and `deletes`. If a key appears in both, the upsert takes precedence.

        Keys must be unique within each input. Returns the upserted rows, read back from storage.
        """
        if self.name not in txn.tables:
            return txn.replace(self.name, self.in_key_order(upserts))
        table = txn.tables[self.name]
        patch_number = len(table.parts)
        changes_df = upserts.withColumn("_removed", lit(False))
        if deletes is not None:
            changes_df = changes_df.join(
                deletes.select(*self.key), list(self.key), "full"
            ).fillna({"_removed": True})
        changes_df = changes_df.withColumn(
            "_patch", lit(patch_number)
        ).sortWithinPartitions(*self.key)
        patch = txn.write(self.name, changes_df, f"patch-{patch_number}")
        written_df = patch.read(txn.spark)
        if not written_df.isEmpty():
            txn.written[self.name] = replace(
                table, parts={**table.parts, **patch.parts}
            )
            if patch_number > self.max_patches:
                self._compact(txn)
        return written_df.filter("NOT _removed").select(*upserts.columns)

    def _patches(
        self, store: TableStore | Transaction, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the latest patch row for each patched key."""
        table = store.tables[self.name]
        labels = [label for label in table.parts if label != FULL_TABLE_PART]
        patch_table = replace(
            table, columns=f"{table.columns}, _removed boolean, _patch int"
        )
        patches_df = patch_table.read(store.spark, labels).filter(key_filter)
        return (
            patches_df
            if len(labels) == 1
            else get_latest_per_key(patches_df, self.key, "_patch")
        )

    def _compact(self, txn: Transaction) -> None:
        table = txn.tables[self.name]
        sizes = {
            label: txn.store.files.size(folder) for label, folder in table.parts.items()
        }
        if sum(sizes.values()) >= (1 + self.rewrite_share) * sizes[FULL_TABLE_PART]:
            txn.replace(self.name, self.in_key_order(self.read(txn)))
        else:
            patches_df = self.in_key_order(
                self._patches(txn).withColumn("_patch", lit(1))
            )
            merged_patch = txn.write(self.name, patches_df, "patch-1")
            txn.written[self.name] = replace(
                table,
                parts={
                    FULL_TABLE_PART: table.parts[FULL_TABLE_PART],
                    **merged_patch.parts,
                },
            )
