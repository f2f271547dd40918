"""Parse items from a JSON feed document of the form ``{"data": [item, ...]}``.

``from_json`` is unsuitable here: it accepts trailing text, silently dropping a second document,
and it converts numbers through a double, which turns the id ``6199990017.0`` into
``6.199990017E9``. Instead, this module runs the standard JSON decoder on Arrow batches and returns
each field as its source text. Type casting is left to Spark.
"""

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEM_PATH = "$.data[]"

_JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SHAPE_TYPE = pa.struct(
    {"path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
)
# Maximum number of documents held in memory as Python objects at once.
_CHUNK_SIZE = 128
_SEPARATOR_RE = re.compile(r"[ \t\r\n,:]*")


def parse_document_items(body: Column, item_schema: StructType) -> Column:
    """Parse a document's items into an array of ``item_schema``, whose fields are all strings.

    Returns an empty array if ``data`` is missing, null or empty. Returns null if the body is not
    exactly one strict JSON object, if ``data`` is anything other than a list of objects, or if
    nesting exceeds the recursion limit of Python's decoder (a thousand levels or more).
    """
    field_names = item_schema.names

    @arrow_udf(ArrayType(item_schema))
    def decode_documents(bodies: pa.Array) -> pa.Array:
        starts = range(0, max(len(bodies), 1), _CHUNK_SIZE)
        return pa.concat_arrays(
            [
                _to_arrow(bodies.slice(start, _CHUNK_SIZE).to_pylist(), field_names)
                for start in starts
            ]
        )

    return decode_documents(body.cast("binary"))


def infer_document_shape(body: Column, field_names: list[str]) -> Column:
    """Count ``occurrences`` per ``path`` and ``json_type`` in a document; null if malformed.

    Paths use ``$`` for the root, ``.name`` for an object field and ``[]`` for a list element.
    Keys are unescaped, and duplicate keys keep the last value. An item missing one of
    ``field_names`` is counted under that field's path with the type ``absent``.
    """

    @arrow_udf("array<struct<path: string, json_type: string, occurrences: long>>")
    def describe_documents(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=float, parse_constant=_reject_json_constant
        )
        documents = (_decode_document(decoder, body.as_py()) for body in bodies)
        shapes = [
            None if doc is None else _count_path_types(doc, field_names)
            for doc in documents
        ]
        return pa.array(shapes, pa.list_(_SHAPE_TYPE))

    return describe_documents(body.cast("binary"))


def _count_path_types(
    document: dict, field_names: list[str]
) -> list[tuple[str, str, int]]:
    counts, stack = Counter(), [("$", [document])]
    while stack:
        path, values = stack.pop()
        children = defaultdict(list)
        for value in values:
            counts[path, _JSON_TYPES[type(value)]] += 1
            if isinstance(value, list):
                children["[]"] += value
            elif isinstance(value, dict):
                for name, child in value.items():
                    children[f".{name}"].append(child)
        stack += [
            (path + _sanitize_surrogates(suffix), nodes)
            for suffix, nodes in children.items()
        ]
    for item in document.get("data") or []:
        counts.update(
            (f"{ITEM_PATH}.{name}", "absent")
            for name in field_names
            if name not in item
        )
    return [(path, json_type, count) for (path, json_type), count in counts.items()]


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _new_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_json_constant
    )


def _to_arrow(bodies: list[bytes | None], field_names: list[str]) -> pa.Array:
    decoder = _new_decoder()
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in field_names]))
    try:
        return pa.array([_parse_items(decoder, body) for body in bodies], arrow_type)
    except (pa.ArrowException, UnicodeEncodeError):
        # A field contains a boolean, a list, an object or a lone surrogate.
        if len(bodies) > 1:
            return pa.concat_arrays([_to_arrow([body], field_names) for body in bodies])
        return pa.array([_extract_raw_items(decoder, bodies[0].decode())], arrow_type)


def _decode_document(decoder: json.JSONDecoder, body: bytes | None) -> dict | None:
    """Decode a document body, returning None if it is malformed."""
    try:
        document = decoder.decode((body or b"").decode())
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    items = document.get("data")
    if (
        items is None
        or isinstance(items, list)
        and all(isinstance(item, dict) for item in items)
    ):
        return document
    return None


def _parse_items(decoder: json.JSONDecoder, body: bytes | None) -> list[dict] | None:
    document = _decode_document(decoder, body)
    return None if document is None else document.get("data") or []


def _extract_raw_items(decoder: json.JSONDecoder, body: str) -> list[dict]:
    """Extract the items of a valid document by slicing each value from the source text."""

    def iter_children(container: str) -> Iterator[str]:
        start = _SEPARATOR_RE.match(container, 1).end()
        while container[start] not in "]}":
            _, end = decoder.raw_decode(container, start)
            yield container[start:end]
            start = _SEPARATOR_RE.match(container, end).end()

    def to_text(value: str) -> str | None:
        if value.startswith('"'):
            return _sanitize_surrogates(decoder.decode(value))
        return None if value == "null" else value

    def parse_object(container: str) -> dict:
        parts = [to_text(child) for child in iter_children(container)]
        return dict(zip(parts[::2], parts[1::2], strict=True))

    return [
        parse_object(item) for item in iter_children(parse_object(body.strip())["data"])
    ]
