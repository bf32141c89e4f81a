"""The nightly refresh: load the snapshot, build the models, test the result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from reelmart.jobs.load import load
from reelmart.operators.grouping import (
    prepend_literal_columns,
    materialize_as_literal,
    union_by_name,
)
from reelmart.operators.profile import count_differences
from reelmart.plans.star_schema import MARTS, MODELS, build
from reelmart.quality.assertions import check_warehouse
from reelmart.sources.tables import SOURCE_TABLES, read_source_tables
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2
RESULTS_TABLE = "assertion_results"
STAGE_ITEMS = {"load": [table.name for table in SOURCE_TABLES], "build": MODELS}


class StageFailed(Exception):
    """Raised when a refresh stage fails, preventing downstream stages from running."""


class Refresh:
    """A single refresh run. Rerunning with the same `run_id` resumes it.

    Each stage's start and outcome are recorded in the warehouse. On resume, finished stages are skipped and
    a failed stage is retried once, with a build continuing from its stored output. Failed assertions
    are recorded as results and do not fail the run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        open_source: Callable[[], Mapping[str, DataFrame]],
        run_id: str | None = None,
        test: bool = True,
    ) -> None:
        self.warehouse = warehouse
        self.run_id = run_id or uuid4().hex
        self._stages = {
            "load": lambda: load(warehouse, open_source()),
            "build": lambda: build(warehouse, run_id=self.run_id),
        }
        if test:
            self._stages["test"] = lambda: warehouse.replace(
                {RESULTS_TABLE: check_warehouse(warehouse).coalesce(1)}
            )

    @property
    def progress(self) -> dict[str, dict]:
        """The `attempts` and last `outcome` of every stage that this run has started."""
        run_state = self.warehouse.store.notes.get("refresh", {})
        return run_state["stages"] if run_state.get("run_id") == self.run_id else {}

    def run(self) -> None:
        """Run the unfinished stages in order, raising `StageFailed` on the first failure."""
        for stage, action in self._stages.items():
            stage_state = self.progress.get(stage, {"attempts": 0, "outcome": None})
            if stage_state["outcome"] == "finished":
                continue
            attempt = stage_state["attempts"] + 1
            if attempt > MAX_ATTEMPTS:
                raise StageFailed(
                    f"Stage {stage} of run {self.run_id} has used its {MAX_ATTEMPTS} attempts"
                )
            self._record(stage, attempt, "started")
            try:
                action()
            except Exception as error:
                self._record(stage, attempt, "stopped")
                raise StageFailed(
                    f"Stage {stage} of run {self.run_id} stopped: {error}"
                ) from error
            self._record(stage, attempt, "finished")

    def item_report(self) -> DataFrame:
        """Return the row count of each loaded table and built model, and the failure count of each assertion."""
        reports = [
            self.warehouse.read(name).selectExpr(
                f"'{stage}' AS stage",
                f"'{name}' AS item",
                "count(*) AS row_count",
                "'ok' AS status",
            )
            for stage, names in STAGE_ITEMS.items()
            for name in names
        ]
        if "test" in self._stages:
            item_expr = "concat_ws('.', table_name, column_name, check_name) AS item"
            results = self.warehouse.read(RESULTS_TABLE)
            reports.append(
                results.selectExpr(
                    "'test' AS stage", item_expr, "failures AS row_count", "status"
                )
            )
        return union_by_name(reports)

    def stage_report(self) -> DataFrame:
        """Return the attempt count, item count and total row count of each stage."""
        attempts = [
            when(col("stage") == stage, state["attempts"])
            for stage, state in self.progress.items()
        ]
        return (
            self.item_report()
            .groupBy("stage", coalesce(*attempts).alias("attempts"))
            .agg(
                count("*").cast("int").alias("item_count"),
                F.sum("row_count").alias("row_total"),
            )
        )

    def _record(self, stage: str, attempt: int, outcome: str) -> None:
        log.info(
            "Run %s: stage %s %s (attempt %d)", self.run_id, stage, outcome, attempt
        )
        stages = {**self.progress, stage: {"attempts": attempt, "outcome": outcome}}
        self.warehouse.store.note("refresh", {"run_id": self.run_id, "stages": stages})


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the load, build and test stages, and report on every table, model and assertion."""
    refresh = Refresh(
        Warehouse(spark, warehouse_dir), lambda: read_source_tables(spark, data_dir)
    )
    refresh.run()
    return refresh.item_report()


def describe_rebuild(
    warehouse: Warehouse, previous_snapshot: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each mart with `previous_snapshot`, counting the rows in both and the keys added and removed."""

    def compare_mart(name: str) -> DataFrame:
        key = MARTS[name].layout.key
        previous_keys = (
            previous_snapshot[name].select(key) if name in previous_snapshot else None
        )
        return prepend_literal_columns(
            count_differences(previous_keys, warehouse.read(name).select(key)),
            mart_name=name,
        )

    report = materialize_as_literal(union_by_name(map(compare_mart, MARTS)))
    return report.withColumnsRenamed(
        {"rows_added": "keys_added", "rows_removed": "keys_removed"}
    )
