"""Every single value of a schemaless export, with its path and type tag.

Items nest to any depth, which no declared schema covers, so each item is walked in
Python, in Arrow batches; there is no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VALUES = "line_no long, source_table string, path string, tag string, value string"
#: Values passed on in one Arrow batch.
BATCH_VALUES = 50_000
SETS = ("SS", "NS", "BS")


class Members(list):
    """The name and value pairs of a JSON object, repeated names included."""


def tagged_values(item: str) -> Iterator[tuple[str, str, str | None]]:
    """path, tag and value text of each value in ``{"Item": {attribute: {TAG: value}}}``.

    Elements of lists and sets add their position to the path. An empty map, list or set
    gives one row of its own with a null value.
    """
    top = json.loads(item, object_pairs_hook=Members, parse_int=str, parse_float=str)
    todo = [(name, tagged) for key, attributes in reversed(top) if key == "Item" for name, tagged in reversed(attributes)]
    while todo:
        path, tagged = todo.pop()
        for tag, value in tagged:
            if tag in ("M", "L", *SETS) and not value:
                yield path, tag, None
            elif tag == "M":
                todo.extend((f"{path}.{name}", inner) for name, inner in reversed(value))
            elif tag == "L":
                todo.extend((f"{path}[{i}]", value[i]) for i in reversed(range(len(value))))
            elif tag in SETS:
                yield from ((f"{path}[{i}]", tag, element) for i, element in enumerate(value))
            elif tag == "NULL":
                yield path, tag, None
            else:
                yield path, tag, str(value).lower() if isinstance(value, bool) else value


def _utf8(text: str | None) -> str | None:
    """Text as it can be stored: half of a surrogate pair becomes a question mark."""
    return None if text is None else text.encode("utf-8", "replace").decode("utf-8")


def export_item_values(exports: DataFrame) -> DataFrame:
    """line_no, source_table, path, tag and value of every value in the export lines' items."""
    schema = pa.schema([("line_no", pa.int64()), *((c, pa.string()) for c in ("source_table", "path", "tag", "value"))])

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for line_no, source, item in zip(*(batch[c].to_pylist() for c in ("line_no", "source_table", "item"))):
                for path, tag, value in tagged_values(item):
                    rows.append((line_no, source, _utf8(path), tag, _utf8(value)))
                    if len(rows) == BATCH_VALUES:
                        yield to_batch(rows)
                        rows = []
        if rows:
            yield to_batch(rows)

    return exports.select("line_no", "source_table", "item").mapInArrow(walk, VALUES)
