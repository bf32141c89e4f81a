from __future__ import annotations

from collections import Counter

from reelmart.operators.checks import AcceptedValues, NotNull, Relationship, Unique
from reelmart.quality.assertions import ASSERTIONS, check_warehouse
from reelmart.sources.warehouse import Warehouse
from tests.comparison import collect_row_counts


def test_fifty_distinct_assertions_are_declared():
    assert Counter(rule.check for rule in set(ASSERTIONS)) == {
        "not_null": 34,
        "unique": 12,
        "accepted_values": 2,
        "relationships": 2,
    }


def test_checks_report_failure_counts_and_isolate_errors(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    children_df = spark.sql(
        "VALUES (1, 'X'), (1, 'X'), (1, 'G'), (2, NULL), (NULL, 'g'), (NULL, 'G') AS rows(id, code)"
    )
    warehouse.replace({"children": children_df, "parents": spark.range(2, 4)})
    expected = {
        Unique("children", "id"): (1, "fail"),
        NotNull("children", "id"): (2, "fail"),
        NotNull("children", "code"): (1, "fail"),
        AcceptedValues("children", "code", ("G", "R")): (2, "fail"),
        Relationship("children", "id", "parents", "id"): (3, "fail"),
        Unique("parents", "id"): (0, "pass"),
        NotNull("parents", "user_id"): (None, "error"),
        Relationship("parents", "id", "children", "user_id"): (None, "error"),
        Unique("nowhere", "id"): (None, "error"),
    }
    report_df = check_warehouse(warehouse, list(expected))
    assert collect_row_counts(report_df) == Counter(
        (rule.table, rule.column, rule.check, *result)
        for rule, result in expected.items()
    )
