"""Compare restored dumps with the output of a sequential reference parser."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from reelmart.definitions import get_query_sql
from reelmart.jobs.restore import QUARANTINE, dump_restore
from reelmart.quality.monitoring import schema_changes
from reelmart.sources.store import TableStore
from reelmart.sources.tables import DATE, ID, SOURCE_TABLES, TEXT
from tests.catalogs import write_catalog
from tests.comparison import assert_matches_sql, fetch, collect_row_counts

TABLES = {table.name: table for table in SOURCE_TABLES}


def parse_field(text: str, data_type: DataType):
    if text == "\\N":
        return None
    if data_type == TEXT:
        return re.sub(
            r"\\([tnr\\])",
            lambda escape: {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}[escape[1]],
            text,
        )
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d" if data_type == DATE else r"[+-]?\d+(\.\d+)?", text, re.ASCII
    ):
        raise ValueError(text)
    if data_type == DATE:
        return date.fromisoformat(text)
    unscaled = Decimal(text).scaleb(0 if data_type == ID else data_type.scale)
    if unscaled != int(unscaled) or abs(unscaled) >= (
        2**63 if data_type == ID else 10**data_type.precision
    ):
        raise ValueError(text)
    return Decimal(text)


def parse_dump_sequentially(data_dir: str) -> tuple[dict[str, Counter], Counter]:
    restored_rows = defaultdict(Counter)
    malformed_lines = Counter()
    active_headers = {}
    for line_id, dump_date, text in fetch(data_dir, "FROM dump_lines ORDER BY line_id"):
        header_match = re.fullmatch(r"COPY public\.(\w+) \((.*)\) FROM stdin;", text)
        if header_match or text == "\\.":
            active_headers[dump_date] = header_match
        elif (header := active_headers.get(dump_date)) and header[1] in TABLES:
            try:
                fields = dict(zip(header[2].split(", "), text.split("\t"), strict=True))
                values = [
                    parse_field(fields.get(field.name, "\\N"), field.data_type)
                    for field in TABLES[header[1]].fields
                ]
                restored_rows[header[1]][line_id, dump_date, *values] += 1
            except ValueError:
                malformed_lines[line_id, text] += 1
    return restored_rows, malformed_lines


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "empty_dir"])
def test_restored_tables_and_quarantine_match_reference(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    restored_rows, malformed_lines = parse_dump_sequentially(data_dir)
    assert (
        collect_row_counts(dump_restore(spark, data_dir, tmp_path))
        == restored_rows["films"]
    )
    store = TableStore(spark, tmp_path)
    for name in TABLES:
        assert collect_row_counts(store.read(name)) == restored_rows[name]
    assert (
        collect_row_counts(store.read(QUARANTINE).select("line_id", "line_text"))
        == malformed_lines
    )


def test_handles_dump_with_thousands_of_blocks(spark, tmp_path):
    section_template = "CREATE TABLE public.t{0} (|    c{1} text|);|COPY public.films (film_id) FROM stdin;|{0}|\\.|{0}"
    lines = [
        (date(year, 1, 1), line)
        for year in (2021, 2022)
        for i in range(2000)
        for line in section_template.format(i, year).split("|")
    ]
    data_dir = write_catalog(
        tmp_path, dump_lines=[(i, *line) for i, line in enumerate(lines)]
    )
    assert (
        collect_row_counts(dump_restore(spark, data_dir))
        == parse_dump_sequentially(data_dir)[0]["films"]
    )
    assert_matches_sql(
        schema_changes(spark, data_dir), get_query_sql(schema_changes), data_dir
    )


def test_repeated_restore_overwrites_only_matching_dump_date(spark, tmp_path):
    # The malformed lines are synthetic test data.
    header = "COPY public.films (film_id, title) FROM stdin;"
    day1 = date(2021, 1, 1)
    day2 = date(2022, 1, 1)
    initial_lines = [
        (day1, header),
        (day1, "1\tKept"),
        (day2, header),
        (day2, "2\tOld"),
        (day2, "x\tBad"),
        (day2, "3"),
    ]

    def restore(name: str, lines: list[tuple]) -> tuple[list, list]:
        data_dir = write_catalog(
            tmp_path / name, dump_lines=[(i, *line) for i, line in enumerate(lines)]
        )
        titles = [
            row.title
            for row in dump_restore(spark, data_dir, tmp_path / "store").collect()
        ]
        quarantine_df = TableStore(spark, tmp_path / "store").read(QUARANTINE)
        return sorted(titles), sorted(row.damage for row in quarantine_df.collect())

    assert restore("both", initial_lines) == (
        ["Kept", "Old"],
        ["bad value in film_id", "wrong field count"],
    )
    assert restore("mended", [(day2, header), (day2, "2\tNew")]) == (
        ["Kept", "New"],
        [],
    )
