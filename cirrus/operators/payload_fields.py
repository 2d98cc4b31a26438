"""Which JSON fields the weather API sends, found without a schema.

The decoder fills in defaults for absent fields, so a renamed or dropped field
goes unnoticed there. Here every value of a body is listed by its path and
JSON type. Spark has no expression that walks JSON of unknown shape, so a small
Python helper does; each task adds up what it has found before the shuffle.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import utc_date
from cirrus.operators.decode import is_2xx


class _Members(list):
    """The members of a JSON object as pairs, repeated names included."""


def _refuse(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


# Numbers are only told from other types, so their value isn't worked out.
_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_constant=_refuse,
                            parse_int=lambda text: 0, parse_float=lambda text: 0)
_KINDS = {str: "string", int: "number", bool: "boolean", type(None): "null", list: "array", _Members: "object"}


def fields_of(body: str | None) -> set[tuple[str, str]] | None:
    """``(path, kind)`` of every value inside a body; None unless it is one JSON object."""
    try:
        document = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, _Members):
        return None
    found, waiting = set(), [(None, document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            inside = [(f"{path}.{name}" if path is not None else name, member) for name, member in value]
        else:
            inside = [(f"{path}[]", element) for element in value]
        found.update([(name, _KINDS[type(member)]) for name, member in inside])
        waiting.extend([pair for pair in inside if isinstance(pair[1], list)])
    return found


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for day, body in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = fields_of(body.as_py())
            if found is not None:
                counts[day, None, None] += 1
                counts.update([(day, path, kind) for path, kind in found])
        days, paths, kinds = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(days, pa.date32()),
            # Half of a surrogate pair can be written in JSON but not in UTF-8.
            pa.array([path if path is None else path.encode("utf-8", "replace").decode() for path in paths], pa.string()),
            pa.array(kinds, pa.string()), pa.array(counts.values(), pa.int64())],
            names=["fetch_date", "path", "kind", "n"])


def payload_fields(responses: DataFrame) -> DataFrame:
    """Per UTC fetch day, path and JSON type: the payloads with such a value and their share.

    Looks at distinct successful payloads with a stamp whose body is one JSON
    object. Member names are joined by ``.``, and ``[]`` stands for the
    elements of an array. Bodies nested deeper than Python's parser goes,
    several thousand levels, are left out.
    """
    bodies = (responses.where(is_2xx() & F.col("fetched_at").isNotNull())
              .select("payload_id", utc_date("fetched_at").alias("fetch_date"), "body")
              .repartition("payload_id").dropDuplicates(["payload_id"]).select("fetch_date", "body"))
    counts = (bodies.mapInArrow(_counted, "fetch_date date, path string, kind string, n bigint")
              .groupBy("fetch_date", "path", "kind").agg(F.sum("n").alias("n_payloads")))
    # The row without a path holds the number of payloads looked at that day.
    total = F.max(F.when(F.col("path").isNull(), F.col("n_payloads"))).over(Window.partitionBy("fetch_date"))
    return (counts.withColumn("share", F.col("n_payloads") / total).where(F.col("path").isNotNull()))
