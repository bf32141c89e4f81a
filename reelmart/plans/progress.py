"""Checkpoints that let a retried build skip completed steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from reelmart.sources.files import FileSystem
from reelmart.sources.scratch import get_shared_folder
from reelmart.sources.store import columns_ddl
from reelmart.sources.warehouse import Warehouse


class BuildProgress:
    """Track completed build steps as checkpoints in the warehouse metadata. Disabled without a `run_id`.

    A checkpoint is valid only for the same run, versions of the `inputs` and bucket count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None,
        inputs: Iterable[str],
        buckets: int,
    ) -> None:
        self._warehouse = warehouse
        self._run_id = run_id
        self._buckets = buckets
        self._files = FileSystem(warehouse.spark)
        input_versions = {name: warehouse.store.tables[name].parts for name in inputs}
        self._basis = {"run_id": run_id, "inputs": input_versions, "buckets": buckets}

    def finished(self, step: str) -> dict | None:
        """Return the step's checkpoint, or None if it is missing or stale."""
        checkpoint = self._warehouse.store.notes.get(f"built_{step}")
        return checkpoint if checkpoint and checkpoint["basis"] == self._basis else None

    def record(self, step: str, **details: object) -> None:
        if self._run_id:
            self._warehouse.store.note(
                f"built_{step}", {"basis": self._basis, **details}
            )

    def rollup(
        self, step: str, build_df: Callable[[], DataFrame], key: str
    ) -> DataFrame:
        """Materialize a rollup bucketed by `key`, reusing an interrupted attempt's output if its files are intact."""
        warehouse, fs = self._warehouse, self._files
        if not self._run_id:
            return warehouse.in_buckets(build_df(), key, self._buckets)
        checkpoint = self.finished(step)
        if (
            checkpoint
            and fs.exists(checkpoint["folder"])
            and fs.size(checkpoint["folder"]) == checkpoint["size"]
        ):
            return warehouse.read_buckets(
                checkpoint["folder"], checkpoint["columns"], key, self._buckets
            )
        # Write outside any scratch scope so the output survives an interrupted build.
        output_dir = fs.fresh_folder(f"{get_shared_folder(warehouse.spark)}/buckets-")
        bucketed_df = warehouse.in_buckets(build_df(), key, self._buckets, output_dir)
        self.record(
            step,
            folder=output_dir,
            columns=columns_ddl(bucketed_df),
            size=fs.size(output_dir),
        )
        return bucketed_df

    def release(self) -> None:
        """Delete the rollups written by this attempt, leaving those owned by earlier attempts."""
        self._files.discard_all()
