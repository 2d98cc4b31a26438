"""Stored history tables on Parquet with batch commits.

Layout under a warehouse folder::

    <root>/<table>/_schema.json                            declared schema (written once)
    <root>/<table>/since=<n>/fetch_date=<d>/batch=<b>@<a>/ rows an attempt at a batch wrote for a UTC day
    <root>/_commits/since=<n>/<b>@<a>.json                 marker of the attempt that was committed
    <root>/_commits/layout.v<n>.json                       partitions that counted when layout ``n`` began

Each attempt at a batch writes partitions of its own in every table it
touches, then the commit marker, which names the attempt. Readers see only
rows of committed attempts. What an earlier, failed attempt left behind never
becomes visible, even if other batches have stored the same rows meanwhile.
Re-running already-stored input is a no-op because :meth:`Warehouse.append`
callers anti-join new rows against the committed keys first.

Parquet cannot commit several tables atomically; the commit marker is the
single point at which all tables of a batch become visible together.

Stored days are replaced in the same way (:class:`Replacement`): new
partitions are written beside the old ones, then one marker begins a new
layout that names every partition that counts from then on. A job that dies
before leaves the old rows in place. Readers open the named partitions and
the batches committed since, so what they list doesn't grow with the batches
ever committed. Replaced partitions are named in the marker as well and can be
deleted once nobody reads them any more; the library never does so itself.

Keyed tables that are merged rather than appended (the latest reading per
city, per-key streaming aggregates) are written as whole versions::

    <root>/<table>/version=<n>/                  one complete version
    <root>/_commits/<table>.v<n>.json            marker of version n
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions import utc_date
from cirrus.sources import schemas

COMMITS = "_commits"
LAYOUT = "layout"
SINCE = "since"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType


CURRENT = TableSpec("weather_current", schemas.WEATHER_CURRENT)
FORECAST = TableSpec("weather_forecast", schemas.WEATHER_FORECAST)
QUARANTINE = TableSpec("quarantine", schemas.QUARANTINE)
STORED = (CURRENT, FORECAST, QUARANTINE)
# Rows that no report can show any more.
ARCHIVED_CURRENT = TableSpec("archived_current", schemas.WEATHER_CURRENT)
ARCHIVED_FORECAST = TableSpec("archived_forecast", schemas.WEATHER_FORECAST)
TABLES = (*STORED, ARCHIVED_CURRENT, ARCHIVED_FORECAST)


class StoreChanged(RuntimeError):
    """Stored days were replaced while a batch was written."""


@dataclass(frozen=True)
class Partition:
    """A partition of a stored table by its path below the table's folder."""

    path: str

    @property
    def fetch_date(self) -> date | None:
        value = self.path.split("/")[1].split("=", 1)[1]
        return None if value.startswith("__") else date.fromisoformat(value)

    @property
    def batch(self) -> str:
        return self.path.split("/")[2].split("=", 1)[1]

    @property
    def writer(self) -> str:
        """The kind of job that wrote it: the start of its batch id, up to the first hyphen."""
        return self.batch.split("-")[0] + "-"


def new_batch_id(prefix: str = "b") -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Warehouse:
    """Folder of stored tables sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[str, str] = {}
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ---- file-system helpers (driver-side metadata only) -----------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        """Write a small file so that it appears complete or not at all."""
        tmp = self._Path(path + f".tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise OSError(f"could not publish {path}")

    def _list_names(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    # ---- tables ----------------------------------------------------------
    def table_path(self, spec: TableSpec) -> str:
        return self._path(spec.name)

    def create(self, spec: TableSpec) -> None:
        """Declare a table if it does not exist yet (idempotent)."""
        schema_path = self._path(spec.name, SCHEMA_FILE)
        if not self._exists(schema_path):
            self._fs.mkdirs(self._Path(self._path(spec.name)))
            self._write_text(schema_path, spec.schema.json())

    def create_all(self, specs=STORED) -> None:
        for spec in specs:
            self.create(spec)

    def _layout(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the current layout and the partitions it began with, by table."""
        info = self.version_info(LAYOUT)
        return (info["version"] + 1, info["partitions"]) if info else (0, {})

    def _committed(self, layout: int) -> list[str]:
        names = self._list_names(self._path(COMMITS, f"{SINCE}={layout}"))
        return sorted(n[:-5] for n in names if n.endswith(".json"))

    def committed_batches(self) -> list[str]:
        """Attempts committed since the current layout began."""
        return self._committed(self._layout()[0])

    def is_committed(self, batch_id: str) -> bool:
        return any(name.split("@")[0] == batch_id for name in self.committed_batches())

    def begin(self, batch_id: str) -> None:
        """Start a new attempt at a batch; rows of earlier ones stay invisible."""
        self._attempts[batch_id] = self._layout()[0], f"{batch_id}@{uuid.uuid4().hex[:12]}"

    def _attempt(self, batch_id: str) -> tuple[int, str]:
        if batch_id not in self._attempts:
            self.begin(batch_id)
        return self._attempts[batch_id]

    def append(self, spec: TableSpec, rows: DataFrame, batch_id: str) -> None:
        """Write a batch's rows of one table, partitioned by UTC fetch date.

        Dynamic partition overwrite replaces only this attempt's partitions, so
        appending twice in one attempt never duplicates rows.
        """
        self.create(spec)
        layout, attempt = self._attempt(batch_id)
        self._write(spec, rows.withColumn(schemas.FETCH_DATE, utc_date("fetched_at"))
                    .withColumn(schemas.BATCH, F.lit(attempt)), layout)

    def _write(self, spec: TableSpec, rows: DataFrame, layout: int) -> None:
        out = (rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields],
                           F.lit(layout).alias(SINCE), schemas.FETCH_DATE, schemas.BATCH)
               # Group rows of a day into few writers; adaptive execution splits a
               # day that is too large for one task and merges small ones.
               .hint("rebalance", schemas.FETCH_DATE))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SINCE, schemas.FETCH_DATE, schemas.BATCH).parquet(self.table_path(spec)))

    def commit(self, batch_id: str, tables: list[str], info: dict | None = None) -> None:
        """Make the rows of the current attempt visible in all tables at once."""
        layout, attempt = self._attempts.pop(batch_id)
        if layout != self._layout()[0]:
            raise StoreChanged(f"stored days were replaced while {batch_id} was written; write it again")
        record = {"batch": batch_id, "tables": tables, **(info or {})}
        folder = self._path(COMMITS, f"{SINCE}={layout}")
        self._fs.mkdirs(self._Path(folder))
        self._write_text(f"{folder}/{attempt}.json", json.dumps(record))

    def written(self, spec: TableSpec, layout: int, attempts: list[str]) -> list[Partition]:
        """The partitions that ``attempts`` wrote since a layout began."""
        found = self._fs.globStatus(self._Path(f"{self.table_path(spec)}/{SINCE}={layout}/*/*")) or []
        parts = (Partition("/".join(status.getPath().toString().split("/")[-3:])) for status in found)
        wanted = set(attempts)
        return [part for part in parts if part.batch in wanted]

    def read(self, spec: TableSpec, batch_prefix: str | None = None,
             with_partitions: bool = False) -> DataFrame:
        """Rows of committed batches; ``batch_prefix`` narrows to one writer."""
        layout, named = self._layout()
        paths = [path for path in named.get(spec.name, [])
                 if Partition(path).batch.startswith(batch_prefix or "")]
        recent = [batch for batch in self._committed(layout) if batch.startswith(batch_prefix or "")]
        if recent and self._exists(f"{self.table_path(spec)}/{SINCE}={layout}"):
            paths.append(f"{SINCE}={layout}")
        df = self.read_partitions(spec, paths).where(
            (F.col(SINCE) < layout) | F.col(schemas.BATCH).isin(recent)).drop(SINCE)
        if not with_partitions:
            df = df.drop(schemas.FETCH_DATE, schemas.BATCH)
        return df

    def read_partitions(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        """All rows below ``paths`` with their partition columns, committed or not."""
        full = T.StructType(spec.schema.fields + [
            T.StructField(SINCE, T.IntegerType(), True),
            T.StructField(schemas.FETCH_DATE, T.DateType(), True),
            T.StructField(schemas.BATCH, T.StringType(), True)])
        if not paths:
            return self.spark.createDataFrame([], full)
        root = self.table_path(spec)
        return self.spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{path}" for path in paths])

    # ---- versioned keyed tables -----------------------------------------
    def latest_version(self, name: str) -> int | None:
        pattern = re.compile(rf"^{re.escape(name)}\.v(\d+)\.json$")
        found = [int(m.group(1)) for n in self._list_names(self._path(COMMITS))
                 if (m := pattern.match(n))]
        return max(found) if found else None

    def read_version(self, name: str, schema: T.StructType) -> DataFrame:
        version = self.latest_version(name)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, f"version={version}"))

    def write_version(self, name: str, rows: DataFrame, info: dict | None = None) -> int:
        """Publish ``rows`` as the next complete version of a keyed table."""
        return self.publish_version(
            name, lambda folder: rows.write.mode("overwrite").parquet(folder), info)

    def publish_version(self, name: str, write: Callable[[str], None], info: dict | None = None) -> int:
        """Let ``write`` fill the folder of the next version, then make it the current one."""
        current = self.latest_version(name)
        version = 0 if current is None else current + 1
        write(self._path(name, f"version={version}"))
        self._fs.mkdirs(self._Path(self._path(COMMITS)))
        record = {"table": name, "version": version, **(info or {})}
        self._write_text(self._path(COMMITS, f"{name}.v{version}.json"), json.dumps(record))
        return version

    def version_info(self, name: str) -> dict | None:
        version = self.latest_version(name)
        if version is None:
            return None
        path = self._Path(self._path(COMMITS, f"{name}.v{version}.json"))
        stream = self._fs.open(path)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)


class Replacement:
    """New partitions for stored ones, in several tables and at one instant.

    Rows are written beside the old ones and stay invisible until
    :meth:`publish`. Batches that are committed meanwhile are kept.
    """

    def __init__(self, wh: Warehouse):
        self._wh = wh
        self._layout, named = wh._layout()
        self._before = wh._committed(self._layout)
        self._attempt = f"days@{uuid.uuid4().hex[:12]}"
        self._writers: set[str] = set()
        self._old: dict[str, set[Partition]] = {}
        self.partitions = {spec.name: [*map(Partition, named.get(spec.name, [])),
                                       *wh.written(spec, self._layout, self._before)] for spec in TABLES}

    def drop(self, spec: TableSpec, partitions: list[Partition]) -> None:
        """Partitions that no longer count once the replacement is published."""
        self._old.setdefault(spec.name, set()).update(partitions)

    def write(self, spec: TableSpec, rows: DataFrame, writers: list[str]) -> None:
        """Write rows that carry their ``fetch_date`` and, as ``writer``, one of ``writers``."""
        self._wh.create(spec)
        self._writers.update(writers)
        self._wh._write(spec, rows.withColumn(schemas.BATCH, F.concat("writer", F.lit(self._attempt))), self._layout)

    def publish(self) -> None:
        """Begin a new layout with the kept, the new and the meanwhile committed partitions."""
        wh, layout = self._wh, self._layout
        late = sorted(set(wh._committed(layout)) - set(self._before))
        new = [writer + self._attempt for writer in self._writers]
        partitions = {}
        for spec in TABLES:
            old = self._old.get(spec.name, set())
            kept = [part for part in self.partitions[spec.name] if part not in old]
            partitions[spec.name] = [part.path for part in [*kept, *wh.written(spec, layout, [*new, *late])]]
        replaced = {name: sorted(part.path for part in parts) for name, parts in self._old.items()}
        record = {"version": layout, "partitions": partitions, "replaced": replaced}
        wh._fs.mkdirs(wh._Path(wh._path(COMMITS)))
        wh._write_text(wh._path(COMMITS, f"{LAYOUT}.v{layout}.json"), json.dumps(record))
