"""A folder of Parquet tables with atomic snapshots and idempotent appends.

Parquet has no ``MERGE`` and a plan may not overwrite the files it reads, so a
table is a series of immutable folders::

    <root>/<table>/snap-000003/               full contents written by replace()
    <root>/<table>/load-000003-<load_id>/     rows appended on top of snap-000003

A folder counts only once Spark's job commit has written its ``_SUCCESS``
marker, so readers never see a partial write. The current state is the newest
committed snapshot plus the committed loads made on top of it. Before any
snapshot exists, a read-only *seed* (for example an existing warehouse export)
stands for snapshot 0.

Appends are keyed by a load id: writing the same load again replaces that
folder instead of adding rows, so a rerun after a crash repeats nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schemas import conform
from ledgerline.sinks.fs import committed_dirs, path_exists, remove

_SNAP = re.compile(r"^snap-(\d{6})$")
_LOAD = re.compile(r"^load-(\d{6})-(.+)$")
_SAFE_ID = re.compile(r"^[A-Za-z0-9_.=-]+$")


def _load_of(path: str) -> str | None:
    """The load id of a load's folder."""
    m = _LOAD.match(path.rstrip("/").rsplit("/", 1)[-1])
    return m.group(2) if m else None


@dataclass
class Warehouse:
    """Tables under ``root``; ``seeds`` maps a table name to a read-only Parquet path.

    ``keys`` names the columns of a table that every written row must have.
    """

    spark: SparkSession
    root: str
    seeds: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    keys: dict[str, list[str]] = field(default_factory=dict)

    # -- layout ----------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _committed(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def _state(self, name: str) -> tuple[int, list[str]]:
        """(current snapshot number, paths that make up the current state).

        One glob lists every committed folder of the table, so the cost of a
        read does not grow with the number of loads on an object store.
        """
        table_dir = self._table_dir(name)
        committed = sorted(committed_dirs(self.spark, table_dir))
        snaps = [int(m.group(1)) for e in committed if (m := _SNAP.match(e))]
        current = max(snaps, default=0)
        paths: list[str] = [f"{table_dir}/snap-{current:06d}"] if snaps else []
        if current == 0 and name in self.seeds and path_exists(self.spark, self.seeds[name]):
            paths.append(self.seeds[name])
        for entry in committed:
            m = _LOAD.match(entry)
            if m and int(m.group(1)) == current:
                paths.append(f"{table_dir}/{entry}")
        return current, paths

    # -- reads -----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        """True when the table has a committed snapshot, load or seed."""
        current, paths = self._state(name)
        return current > 0 or bool(paths)

    def read(self, name: str, exclude_load: str | Collection[str] = ()) -> DataFrame | None:
        """Current contents, or None when the table does not exist.

        ``exclude_load`` leaves out the folders of one or several loads, so a
        load can be recomputed against the state before it.
        """
        left_out = {exclude_load} if isinstance(exclude_load, str) else set(exclude_load)
        paths = [p for p in self._state(name)[1] if _load_of(p) not in left_out]
        if not paths:
            return None
        schema = self.schemas.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        return conform(df, schema) if schema is not None else df

    def read_or_empty(self, name: str, exclude_load: str | Collection[str] = ()) -> DataFrame:
        df = self.read(name, exclude_load)
        if df is not None:
            return df
        schema = self.schemas.get(name)
        if schema is None:
            raise KeyError(f"table {name} does not exist and has no declared schema")
        return self.spark.createDataFrame([], schema)

    def loads(self, name: str) -> list[str]:
        """Ids of the committed loads on top of the current snapshot."""
        return [load for p in self._state(name)[1] if (load := _load_of(p))]

    def read_loads(self, name: str, load_ids: Collection[str]) -> DataFrame | None:
        """Rows of some loads on top of the current snapshot, with every column that they were written with."""
        paths = [p for p in self._state(name)[1] if _load_of(p) in load_ids]
        return self.spark.read.parquet(*paths) if paths else None

    # -- writes ----------------------------------------------------------------
    def _prepare(self, name: str, df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        """Cast to the table's schema; the write fails on a row without one of the table's keys."""
        schema = self.schemas.get(name)
        if schema is not None:
            df = conform(df, StructType(schema.fields + [df.schema[c] for c in extra]))
        for key in self.keys.get(name, []):
            missing = F.raise_error(F.lit(f"{name}: a row has no {key}")).cast(df.schema[key].dataType)
            df = df.withColumn(key, F.coalesce(F.col(key), missing))
        return df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's new snapshot; returns the table read back."""
        current, _ = self._state(name)
        path = f"{self._table_dir(name)}/snap-{current + 1:06d}"
        self._prepare(name, df).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame, load_id: str, extra: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as load ``load_id`` on top of the current snapshot.

        Writing the same load id again replaces that load's rows. ``extra``
        names columns beyond the table's own to keep with this load, such as
        where a row came from; only ``read_loads`` gives them. Returns the
        rows of this load read back from storage.
        """
        if not _SAFE_ID.match(load_id):
            raise ValueError(f"load id must be a plain token: {load_id!r}")
        current, _ = self._state(name)
        path = f"{self._table_dir(name)}/load-{current:06d}-{load_id}"
        self._prepare(name, df, extra).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @contextmanager
    def staged(self, df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
        """Write ``df`` once for several readers; the copy is removed when the ``with`` block ends."""
        path = f"{self.root.rstrip('/')}/_staged/{uuid.uuid4().hex}"
        try:
            df.write.partitionBy(*partition_by).parquet(path)
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            remove(self.spark, path)

    # -- maintenance -----------------------------------------------------------
    def load_count(self, name: str) -> int:
        """Committed loads on top of the current snapshot (each is one folder a read must list)."""
        return len(self.loads(name))

    def compact(self, name: str) -> DataFrame | None:
        """Fold the current snapshot and its loads into one new snapshot; contents are unchanged."""
        current = self.read(name)
        if current is None:
            return None
        return self.replace(name, current)

