"""The raw input tables, their declared schemas, and typed access to them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dishledger.functions.times import timestamp_lit
from dishledger.operators.payloads import (
    INT,
    MONEY,
    VALID,
    TEXT,
    TIME,
    Field,
    parse_payloads,
)
from dishledger.session import configure_session


@dataclass(frozen=True)
class InputTable:
    """A raw table and its schema as a DDL string."""

    name: str
    schema: str


@dataclass(frozen=True)
class Source(InputTable):
    """A staging table with a JSON payload column and envelope (metadata) columns.

    `times` lists the timestamp columns that incremental loads filter on. If `keeps_text` is set,
    valid rows retain the raw payload alongside the parsed fields.
    """

    payload: str
    fields: tuple[Field, ...]
    times: tuple[str, ...]
    keeps_text: bool = False

    @property
    def envelope(self) -> dict[str, str]:
        """The SQL types of the envelope columns, excluding those overridden by a payload field."""
        excluded = {self.payload, *(field.column for field in self.fields)}
        columns = (definition.split() for definition in self.schema.split(","))
        return {name: sql_type for name, sql_type in columns if name not in excluded}

    def with_fields(self, raw_df: DataFrame) -> DataFrame:
        """Add the typed payload fields, replacing same-named columns, and a validation `verdict`."""
        base_df = raw_df.drop(*(field.column for field in self.fields))
        return parse_payloads(base_df, self.payload, self.fields)

    def skim(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Extract only `columns`, avoiding the cost of a full parse. May include invalid rows."""
        fields = tuple(field for field in self.fields if field.column in columns)
        return replace(self, fields=fields).with_fields(raw_df).select(*columns)

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Apply `with_fields`, keeping the raw `payload` only for invalid rows or if `keeps_text`."""
        keep_payload = lit(True) if self.keeps_text else col("verdict") != VALID
        raw_payload = when(keep_payload, col(self.payload))
        return (
            self.with_fields(raw_df)
            .withColumn("payload", raw_payload)
            .drop(self.payload)
        )

    def sound(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw rows and return the valid ones with their typed fields."""
        return self.keep_sound(self.parse(raw_df))

    def keep_sound(self, parsed_df: DataFrame) -> DataFrame:
        """Filter parsed rows to those with a valid payload."""
        valid_df = parsed_df.filter(col("verdict") == VALID)
        return (
            valid_df.drop("verdict")
            if self.keeps_text
            else valid_df.drop("verdict", "payload")
        )


USERS = Source(
    "ordersystem_users",
    """row_id bigint, object_id string, object_value string, update_ts timestamp_ntz,
    loaded_at timestamp_ntz""",
    payload="object_value",
    fields=(
        Field("document_id", TEXT, "_id"),
        Field("user_name", TEXT, "name"),
        Field("user_login", TEXT, "login"),
    ),
    times=("update_ts",),
)

_MENU_ENTRY_FIELDS = (
    Field("product_id", TEXT, "_id"),
    Field("product_name", TEXT, "name"),
    Field("product_price", MONEY, "price"),
    Field("category", TEXT, extra=True),
)
RESTAURANTS = Source(
    "ordersystem_restaurants",
    USERS.schema,
    payload="object_value",
    fields=(
        Field("document_id", TEXT, "_id"),
        Field("restaurant_name", TEXT, "name"),
        Field("ts", TIME, "update_ts"),
        Field("menu", _MENU_ENTRY_FIELDS),
    ),
    times=("update_ts", "ts"),
)

ORDERS = Source(
    "ordersystem_orders",
    "row_id bigint, object_value string, update_ts timestamp_ntz, loaded_at timestamp_ntz",
    payload="object_value",
    fields=(
        Field("order_key", TEXT, "_id"),
        Field("order_status", TEXT, "final_status"),
        Field("ts", TIME, "update_ts"),
        Field("user_id", TEXT, "user.id"),
        Field("restaurant_id", TEXT, "restaurant.id"),
        Field("cost", MONEY, extra=True),
        Field("comment", TEXT, extra=True),
    ),
    times=("update_ts", "ts"),
)

_SALE_LINE_FIELDS = (
    Field("product_id", TEXT),
    Field("price", MONEY),
    Field("count", INT, "quantity"),
    Field("bonus_payment", MONEY),
    Field("bonus_grant", MONEY),
)
EVENTS = Source(
    "bonussystem_events",
    """event_id bigint, event_ts timestamp_ntz, event_type string, event_value string,
    user_id string, loaded_at timestamp_ntz""",
    payload="event_value",
    fields=(
        Field("order_key", TEXT, "order_id"),
        Field("lines", _SALE_LINE_FIELDS, "product_payments"),
    ),
    times=("event_ts",),
)

COURIERS = Source(
    "couriers",
    "courier_id string, object_value string, loaded_at timestamp_ntz",
    payload="object_value",
    fields=(Field("document_id", TEXT, "_id"), Field("courier_name", TEXT, "name")),
    times=(),
)

# Deliveries have no row ID, so the raw payload is the tiebreaker for records in the same load.
DELIVERIES = Source(
    "deliveries",
    "order_ts timestamp_ntz, object_value string, loaded_at timestamp_ntz",
    payload="object_value",
    fields=(
        Field("delivery_id", TEXT),
        Field("order_id", TEXT),
        Field("courier_id", TEXT),
        Field("order_ts", TIME),
        Field("rate", INT),
        Field("tip_sum", MONEY),
        Field("delivery_ts", TIME, extra=True),
        Field("address", TEXT, extra=True),
    ),
    times=("order_ts",),
    keeps_text=True,
)

SOURCES = (USERS, RESTAURANTS, ORDERS, EVENTS, COURIERS, DELIVERIES)

DELIVERY_PAGES = InputTable(
    "delivery_pages",
    """pull_id bigint, city_id bigint, page_no int, from_ts timestamp_ntz, to_ts timestamp_ntz,
    fetched_at timestamp_ntz, http_status int, body string""",
)
COURIER_PAGES = InputTable(
    "courier_pages",
    """pull_id bigint, city_id bigint, page_no int, fetched_at timestamp_ntz, http_status int,
    body string""",
)
SETTINGS = InputTable(
    "wf_settings",
    "entity_name string, layer string, update_ts timestamp_ntz, settings string",
)


@dataclass(frozen=True)
class Staging:
    """Storage-independent access to the input tables. `raw` returns each table's DataFrame."""

    spark: SparkSession
    raw: Callable[[InputTable], DataFrame]
    is_in_files: bool = False

    def __post_init__(self) -> None:
        configure_session(self.spark)

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> Staging:
        """Read inputs from `<input_dir>/<name>.parquet`, each either a file or a directory."""

        def read(table: InputTable) -> DataFrame:
            return spark.read.schema(table.schema).parquet(
                get_input_path(input_dir, table)
            )

        return cls(spark, read, is_in_files=True)

    def before(self, cutoff: datetime | date | str) -> Staging:
        """Return the staging tables and response logs limited to rows ingested before `cutoff`."""

        def read(table: InputTable) -> DataFrame:
            ingestion_col = "loaded_at" if isinstance(table, Source) else "fetched_at"
            return self.raw(table).filter(col(ingestion_col) < timestamp_lit(cutoff))

        return replace(self, raw=read)

    def parsed(self, source: Source) -> DataFrame:
        """Return all rows of a staging table with their typed fields and validation `verdict`."""
        return source.parse(self.raw(source))

    def sound(self, source: Source) -> DataFrame:
        """Return the parsed rows of a staging table that have a valid payload."""
        return source.sound(self.raw(source))


def get_input_path(input_dir: str, table: InputTable) -> str:
    """Return the table's path under the input directory."""
    return f"{str(input_dir).rstrip('/')}/{table.name}.parquet"
