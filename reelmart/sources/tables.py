"""Input table definitions: columns, types and constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()


@dataclass(frozen=True)
class Field:
    """A column definition. Constraints are enforced on inserts, but not on reads or snapshot loads."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as `<name>.parquet`, either a single file or a directory of files."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


USER_RATING = Field("user_rating", DecimalType(2, 1), bounds=(1, 5))
FILM_FIELDS = (
    Field("title", TEXT, required=True, max_length=255),
    Field("release_date", DATE),
    Field("price", DecimalType(5, 2)),
    Field("rating", TEXT, max_length=10),
    USER_RATING,
)
FILM_ATTRIBUTES = [field.name for field in FILM_FIELDS]

FILM_ID = Field("film_id", ID, required=True)
ACTOR_ID = Field("actor_id", ID, required=True)

FILMS = Table("films", ("film_id",), (FILM_ID, *FILM_FIELDS))
ACTORS = Table(
    "actors",
    ("actor_id",),
    (ACTOR_ID, Field("actor_name", TEXT, required=True, max_length=255)),
)
FILM_ACTORS = Table("film_actors", ("film_id", "actor_id"), (FILM_ID, ACTOR_ID))
FILM_CATEGORY = Table(
    "film_category",
    ("category_id",),
    (
        Field("category_id", ID, required=True),
        Field("film_id", ID),
        Field("category_name", TEXT, required=True, max_length=50),
    ),
)
USERS = Table(
    "users",
    ("id",),
    (
        Field("id", ID, required=True),
        Field("first_name", TEXT, max_length=50),
        Field("last_name", TEXT, max_length=50),
        Field("email", TEXT, max_length=100),
        Field("date_of_birth", DATE),
    ),
)

CATALOG_TABLES = (FILMS, ACTORS, FILM_ACTORS, FILM_CATEGORY)
SOURCE_TABLES = (*CATALOG_TABLES, USERS)

# Child table -> {foreign key column: parent table}. Each column references the parent key of the same name.
FOREIGN_KEYS = {
    FILM_ACTORS: {"film_id": FILMS, "actor_id": ACTORS},
    FILM_CATEGORY: {"film_id": FILMS},
}

_INTAKE_FIELDS = (Field("intake_id", ID), Field("batch_id", ID))
FILM_INTAKE = Table(
    "film_intake",
    ("intake_id",),
    (
        *_INTAKE_FIELDS,
        Field("received_at", INSTANT),
        *[Field(name, TEXT) for name in FILM_ATTRIBUTES],
    ),
)
CREDIT_INTAKE = Table(
    "credit_intake",
    ("intake_id",),
    (*_INTAKE_FIELDS, Field("film_id", ID), Field("actor_id", ID)),
)

_CHANGE_ID = Field("change_id", ID)
_CHANGE_FIELDS = (
    Field("op", TEXT),
    Field("changed_at", INSTANT),
    Field("captured_at", INSTANT),
)
FILM_CHANGES = Table(
    "film_changes", ("change_id",), (_CHANGE_ID, FILM_ID, *_CHANGE_FIELDS, *FILM_FIELDS)
)
CREDIT_CHANGES = Table(
    "credit_changes", ("change_id",), (_CHANGE_ID, FILM_ID, ACTOR_ID, *_CHANGE_FIELDS)
)

FILM_SNAPSHOTS = Table(
    "film_snapshots",
    ("film_id", "snapshot_date"),
    (FILM_ID, Field("snapshot_date", DATE), *FILM_FIELDS),
)
DUMP_LINES = Table(
    "dump_lines",
    ("line_id",),
    (Field("line_id", ID), Field("dump_date", DATE), Field("line_text", TEXT)),
)


def get_source_table(name: str) -> Table:
    """Return the source table definition with the given name."""
    for table in SOURCE_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"Unknown source table {name!r}; there are {', '.join(table.name for table in SOURCE_TABLES)}"
    )


def read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all source tables with their declared schemas, keyed by table name."""
    return {table.name: table.read(spark, data_dir) for table in SOURCE_TABLES}
