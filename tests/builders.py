"""Build input rows for tests. All people, places and amounts are synthetic."""

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dishledger.sources import staging

INPUTS = (
    *staging.SOURCES,
    staging.DELIVERY_PAGES,
    staging.COURIER_PAGES,
    staging.SETTINGS,
)
EARLY_TS = "2024-01-01 00:00:00"
USE_DEFAULT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1)


def parse_ts(text):
    return text and datetime.fromisoformat(text)


def to_json(value):
    return json.dumps(value, ensure_ascii=False)


def user(key, name="Anna", time=EARLY_TS, loaded=None, **payload):
    document = {"_id": key, "name": name, "login": f"{key}-login", **payload}
    return staging.USERS, _make_document(
        document, time, loaded or time or EARLY_TS, object_id=key
    )


def restaurant(
    key, menu, name="Alpha", time=EARLY_TS, loaded=None, envelope=USE_DEFAULT, **payload
):
    """Build a restaurant row. `menu` maps product ids to prices; non-dict values are used as is."""
    if isinstance(menu, dict):
        menu = [
            {"_id": product_id, "name": f"dish {product_id}", "price": price}
            for product_id, price in menu.items()
        ]
    document = {"_id": key, "name": name, "update_ts": time, "menu": menu, **payload}
    update_ts = time if envelope is USE_DEFAULT else envelope
    return staging.RESTAURANTS, _make_document(
        document, update_ts, loaded or time, object_id=key
    )


def order(
    key,
    time,
    status="CLOSED",
    by="u1",
    of="r1",
    loaded=None,
    envelope=USE_DEFAULT,
    **payload,
):
    document = {"_id": key, "final_status": status, "update_ts": time}
    document |= {"user": {"id": by}, "restaurant": {"id": of}, **payload}
    update_ts = time if envelope is USE_DEFAULT else envelope
    return staging.ORDERS, _make_document(document, update_ts, loaded or time)


def make_sale_line(product_id, price, quantity=1, paid=0, granted=0):
    amounts = {
        "price": price,
        "quantity": quantity,
        "bonus_payment": paid,
        "bonus_grant": granted,
    }
    return {"product_id": product_id, **amounts}


def make_event(
    order_key, time, *lines, loaded=None, kind="bonus_transaction", event_id=None
):
    return staging.EVENTS, {
        "event_id": event_id or next(_id_counter),
        "event_ts": parse_ts(time),
        "event_type": kind,
        "event_value": to_json({"order_id": order_key, "product_payments": lines}),
        "user_id": "u1",
        "loaded_at": parse_ts(loaded or time),
    }


def courier(key, name="Kim", loaded=EARLY_TS):
    record = to_json({"_id": key, "name": name})
    return staging.COURIERS, {
        "courier_id": key,
        "object_value": record,
        "loaded_at": parse_ts(loaded),
    }


def trip(key, time, order_key="o1", by="c1", rate=5, tip=0, **extra_fields):
    """Build a delivery record in the courier service's format."""
    record = {
        "delivery_id": key,
        "order_id": order_key,
        "courier_id": by,
        "order_ts": time,
    }
    return {**record, "rate": rate, "tip_sum": tip, **extra_fields}


def make_delivery(key, time, *args, loaded=None, **kwargs):
    return staging.DELIVERIES, {
        "order_ts": parse_ts(time),
        "object_value": to_json(trip(key, time, *args, **kwargs)),
        "loaded_at": parse_ts(loaded or time),
    }


def make_response(
    log_table, pull_id, page_no, body, status=200, city=1, fetched=EARLY_TS
):
    """Build an API response row. `body` is a list of records or the raw response text."""
    return log_table, {
        "pull_id": pull_id,
        "city_id": city,
        "page_no": page_no,
        "from_ts": parse_ts(EARLY_TS),
        "to_ts": parse_ts(fetched),
        "fetched_at": parse_ts(fetched),
        "http_status": status,
        "body": to_json(body) if isinstance(body, list) else body,
    }


def pull(log_table, pull_id, *pages, **kwargs):
    """Build the responses for a complete API pull: the given pages plus a final empty page."""
    return [
        make_response(log_table, pull_id, page_no, page, **kwargs)
        for page_no, page in enumerate([*pages, []])
    ]


def make_setting(entity, time=None, settings=None):
    columns = {
        "entity_name": entity,
        "layer": "dds",
        "update_ts": parse_ts(time),
        "settings": settings,
    }
    return staging.SETTINGS, columns


def with_overrides(row, **columns):
    table, values = row
    return table, {**values, **columns}


def write_table(path, table, rows):
    column_defs = (column_def.split() for column_def in table.schema.split(","))
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in column_defs]
    )
    table_rows = [values for row_table, values in rows if row_table is table]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(table_rows, schema), path)


def write_inputs(input_dir, rows):
    """Write all nine input tables, including empty ones, and return the directory path."""
    for table in INPUTS:
        write_table(staging.get_input_path(input_dir, table), table, rows)
    return str(input_dir)


def _make_document(payload, update_ts, loaded, **envelope):
    columns = {
        "row_id": next(_id_counter),
        "object_value": to_json(payload),
        **envelope,
    }
    return {**columns, "update_ts": parse_ts(update_ts), "loaded_at": parse_ts(loaded)}
