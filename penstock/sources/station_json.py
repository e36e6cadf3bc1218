"""Parse JSON responses from the river-station service: ``{"items": [...]}``."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from penstock.functions import json_text
from penstock.operators.layout import evaluate_once, spread
from penstock.schema import STATION_FIELDS

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns that the jobs require from a stored response.
RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp, http_status int, body string"
)

_LEAF_SCHEMA = """
    response_id bigint, item_no int, path string, json_type string,
    text_value string, number_value double, list_length int
"""
_LEAF_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "item_no": pa.int32(),
        "path": pa.string(),
        "json_type": pa.string(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
        "list_length": pa.int32(),
    }
)

# An item is either a variant or, from the fallback parser, JSON text plus a map of station fields.
_ITEMS_TYPE = "array<struct<json: string, fields: map<string, string>>>"

# Values that do not round-trip through Spark: numbers too large for a double or decimal and, in
# string fields, fractional numbers, objects, and arrays with non-string elements.
_TEXT_FIELDS = "stationReference|label|riverName|catchmentName|town"
_LOSSY_JSON_PATTERN = (
    r"\d[eE][+-]?\d{3}|\d[\d.]{38}"
    rf'|"(?:{_TEXT_FIELDS})"\s*+:\s*+(?:-0|-?\d++[.eE]|\{{|\[(?:\s*+"[^"]*+"\s*+,?)*+\s*+[^]])'
)


def _get_field_text(item: object, path: str) -> str | None:
    for key in path.split("."):
        item = dict(item).get(key) if isinstance(item, tuple) else None
    if item is None:
        return None
    return (
        _sanitise_surrogates(item)
        if isinstance(item, str)
        else json_text.to_compact_json(item)
    )


def _parse_items(body: str) -> list[dict] | None:
    """Parse the items of a body starting with ``{``. Return None unless it is one valid object."""
    try:
        items = dict(json_text.parse(body)).get("items")
    except ValueError:
        return None
    return [
        {
            "json": json_text.to_compact_json(item),
            "fields": [(path, _get_field_text(item, path)) for path in STATION_FIELDS],
        }
        for item in (items if isinstance(items, list) else ())
    ]


def _parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add the parsed ``items`` and ``_is_object``, true if the body is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the body
    is parsed as the first element of an array that must end with the body's checksum.

    Spark's parser also limits depth and size, and reformats some numbers. Only bodies that it
    rejects or would alter fall back to a strict Python parser without these limitations.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_ITEMS_TYPE))

    @F.arrow_udf(_ITEMS_TYPE)
    def parse_items_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and _parse_items(body) for body in bodies.to_pylist()], arrow_type
        )

    def build_item(value: Column, text: Column) -> Column:
        return F.struct(value.cast("variant").alias("value"), text.alias("text"))

    body = F.col("body")
    pair = F.col("_pair")
    fallback_items = F.col("_second")
    checksum = F.xxhash64(body)
    starts_with_brace = body.rlike(r"\A\s*+\{")
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    elements = F.when(
        starts_with_brace & ~body.rlike(_LOSSY_JSON_PATTERN),
        F.try_parse_json(wrapped_body),
    )
    is_parsed = (F.size(pair) == 2) & (F.get(pair, 1).try_cast("bigint") == checksum)
    native_columns = {
        "_is_read": is_parsed.eqNullSafe(True),
        "_first": F.try_variant_get(F.get(pair, 0), "$.items", "array<variant>"),
    }
    native_df = responses_df.withColumn(
        "_pair", elements.cast("array<variant>")
    ).withColumns(native_columns)
    parsed_df = evaluate_once(native_df.drop("_pair"), *native_columns).withColumn(
        "_second",
        parse_items_udf(
            F.when(starts_with_brace & ~F.col("_is_read"), F.make_valid_utf8(body))
        ),
    )
    items = F.when(
        F.col("_is_read"),
        F.transform("_first", lambda value: build_item(value, F.lit(None))),
    )
    output_columns = {
        "_is_object": F.col("_is_read") | fallback_items.isNotNull(),
        "items": items.otherwise(
            F.transform(fallback_items, lambda text: build_item(F.lit(None), text))
        ),
    }
    return evaluate_once(
        parsed_df.withColumns(output_columns).drop(*native_columns, "_second"),
        *output_columns,
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, for ``ok`` responses, its ``items`` array."""
    status = F.col("http_status")
    items = F.col("items")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(~F.col("_is_object"), "bad_json")
        .when(F.size(items) > 0, "ok")
        .otherwise("no_items")
    )
    return (
        _parse_responses(spread(responses_df, "response_id"))
        .withColumn("outcome", outcome)
        .withColumn("items", F.when(F.col("outcome") == "ok", items))
        .drop("_is_object")
    )


def explode_items(classified_df: DataFrame) -> DataFrame:
    """Explode ``ok`` responses into one row per item, for ``item_json`` and ``item_text``."""
    return classified_df.select(
        "response_id", "fetched_at", F.posexplode("items").alias("item_no", "item")
    )


def item_json() -> Column:
    """Return the item as a JSON string."""
    return F.coalesce("item.text.json", F.to_json("item.value"))


def item_text(path: str) -> Column:
    """Extract one of ``STATION_FIELDS``: strings unchanged, other values as compact JSON."""
    variant_value = F.try_variant_get("item.value", f"$.{path}", "string")
    return F.coalesce(F.col("item.text.fields")[path], variant_value)


def _sanitise_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _describe_json_value(value: object) -> dict:
    match value:
        case None:
            return {"json_type": "null"}
        case bool():
            return {"json_type": "boolean", "text_value": json.dumps(value)}
        case json_text.RawJson():
            return {"json_type": "number", "number_value": float(value)}
        case str():
            return {"json_type": "string", "text_value": _sanitise_surrogates(value)}
        case _:
            return {"json_type": "list", "list_length": len(value)}


def _flatten_object(members: tuple) -> dict[str, object]:
    """Flatten an object's (key, value) pairs to dotted paths, keeping the last value per path."""
    leaves, stack = {}, list(reversed(members))
    while stack:
        path, value = stack.pop()
        if isinstance(value, tuple):
            stack.extend((f"{path}.{key}", child) for key, child in reversed(value))
        else:
            leaves[_sanitise_surrogates(path)] = value
    return leaves


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for response_id, body in zip(batch["response_id"].to_pylist(), batch["body"]):
            document = json_text.parse(body.as_py())
            rows = [
                {
                    "response_id": response_id,
                    "item_no": item_no,
                    "path": path,
                    **_describe_json_value(value),
                }
                for item_no, item in enumerate(dict(document)["items"])
                if isinstance(item, tuple)
                for path, value in _flatten_object(item).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _LEAF_ARROW_SCHEMA)


def flatten_items(classified_df: DataFrame) -> DataFrame:
    """Flatten each item into one row per leaf, keyed by dotted path. Arrays count as leaves.

    This runs in Python because Spark's JSON types limit nesting depth and do not preserve key
    order. Responses are processed one at a time, with no shuffle.
    """
    valid_df = classified_df.where(F.col("outcome") == "ok").select(
        "response_id", "body"
    )
    return valid_df.mapInArrow(_flatten_batches, _LEAF_SCHEMA)
