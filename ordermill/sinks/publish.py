"""Atomic, versioned publishing of Parquet tables.

A published table is a folder::

    <root>/data/run=<id>/[<part>=<value>/]part-*.parquet   written once, never changed
    <root>/keys/run=<id>/<part>=<value>/part-*.parquet      marks of the keys in each of those folders
    <root>/_commits/<version>.json                          one manifest per version

Every publish writes its rows to a new ``run=`` folder with an ordinary
parallel Spark write, then creates the next manifest file. Creating that one
small file is the commit: a reader resolves the newest manifest and reads
exactly the folders it lists, so it never sees a table empty or half written.
A failed write leaves no manifest and the previous version stays current.
Older runs stay on disk for readers still using them.

A manifest maps each segment to the folders that hold it. An unpartitioned table
has one segment; a partitioned table has one per partition value, so replacing a
day or a month rewrites only that partition and leaves the others' files
untouched. An append adds a folder to the segments it has rows for; a segment
that would reach ``MAX_FOLDERS`` of them is written anew as one.

A partitioned table may name key columns. Each written folder then has a list of
its keys' 64-bit marks beside it, so that a merge opens only the partitions that
hold a key of its batch. A Bloom filter would be smaller, but with a million keys
in a batch nearly every partition would seem to hold one of them.

A table may have a catalog view, for readers in SQL. Each publish registers its
version as an external table over the listed folders, ``<view>_v<version>``, and
then points the view at it: a query reads the old or the new version, never a mix.

One writer per table is assumed; a second writer racing for the same version
fails on the create-once manifest instead of losing data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordermill.operators.merge import key_mark
from ordermill.session import HadoopFS, short_methods

# Folders that appends may leave in a segment before it is compacted.
MAX_FOLDERS = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters Hive-style partition folder names percent-encode.
_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(i) for i in range(1, 32)} | {chr(127)}


def partition_dir_name(column: str, value) -> str:
    """The folder name Spark gives the partition ``column=value``."""
    if value is None:
        return f"{column}={_NULL_PARTITION}"
    text = str(value)
    if text == "":
        return f"{column}={_NULL_PARTITION}"
    escaped = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in text)
    return f"{column}={escaped}"


def _name(column: str) -> str:
    """``column`` quoted for SQL."""
    return "`" + column.replace("`", "``") + "`"


def _text(value: str) -> str:
    """``value`` as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class PublishResult:
    version: int | None
    rows: int
    published: bool
    info: dict = field(default_factory=dict)


class EmptyBatchError(RuntimeError):
    """Raised when an empty batch would replace a table without permission."""


class PublishedTable:
    """A Parquet table replaced by atomic version switch."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None, key_columns: Sequence[str] = (),
                 view: str | None = None):
        self.spark = spark
        self.view = view
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)
        self._partition_by = partition_by
        self._key_columns = list(key_columns)

    # -- reading ------------------------------------------------------------

    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    @property
    def keys_dir(self) -> str:
        return f"{self.root}/keys"

    def versions(self) -> list[int]:
        names = self.fs.list_names(self.commits_dir)
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, version: int | None = None) -> dict | None:
        versions = self.versions()
        if not versions:
            return None
        v = versions[-1] if version is None else version
        found = json.loads(self.fs.read_text(f"{self.commits_dir}/{v:012d}.json"))
        # Earlier manifests name the one folder of a segment without a list.
        found["segments"] = {k: [f] if isinstance(f, str) else f for k, f in found["segments"].items()}
        return found

    def exists(self) -> bool:
        return bool(self.versions())

    @property
    def partition_by(self) -> str | None:
        m = self.manifest()
        return m["partition_by"] if m else self._partition_by

    @property
    def key_columns(self) -> list[str]:
        m = self.manifest()
        return m.get("key_columns", []) if m else self._key_columns

    def schema(self) -> StructType | None:
        m = self.manifest()
        return StructType.fromJson(json.loads(m["schema"])) if m else None

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the current (or a given) version."""
        m = self.manifest(version)
        if m is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        schema = StructType.fromJson(json.loads(m["schema"]))
        return self._read_folders([f for folders in m["segments"].values() for f in folders], schema)

    def read_holding(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The current rows of all partitions that may hold one of the batch's ``keys``.

        Only the marks of the keys are read to find them. Without marks for these keys, all rows.
        """
        m = self.manifest()
        marked = m.get("key_columns", [])
        if not m["segments"] or not marked or not set(marked) <= set(keys):
            return self.read()
        wanted = batch.select(key_mark(marked).alias("mark")).distinct()
        if not wanted.where("mark = 0").isEmpty():
            return self.read()
        folders = [f.replace(self.data_dir, self.keys_dir, 1) for found in m["segments"].values() for f in found]
        part = StructField(m["partition_by"], StringType())
        marks = self.spark.read.schema(StructType([StructField("mark", LongType()), part, StructField("run", StringType())])) \
            .option("basePath", self.keys_dir).parquet(*folders)
        wanted = wanted.union(self.spark.range(1).select("id"))
        hit = {partition_dir_name(part.name, r[0])
               for r in marks.join(wanted, "mark", "left_semi").select(F.col(f"`{part.name}`")).distinct().collect()}
        schema = StructType.fromJson(json.loads(m["schema"]))
        return self._read_folders([f for name, found in m["segments"].items() if name in hit for f in found], schema)

    def _read_folders(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        read_schema = StructType(list(schema.fields) + [StructField("run", StringType())])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.data_dir)
            .parquet(*paths)
        )
        return df.select(*[F.col(f"`{f.name.replace('`', '``')}`") for f in schema.fields])

    # -- writing ------------------------------------------------------------

    def _write(self, df: DataFrame, partition_by: str | None) -> tuple[dict[str, list[str]], int]:
        run_dir = f"{self.data_dir}/run={uuid.uuid4().hex}"
        obs = Observation("publish")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with short_methods(df.sparkSession):
            writer.save(run_dir)
        rows = int(obs.get["rows"])
        if partition_by:
            prefix = f"{partition_by}="
            segments = {
                name: [f"{run_dir}/{name}"]
                for name in self.fs.list_names(run_dir, dirs_only=True)
                if name.startswith(prefix)
            }
            marked = self.key_columns
            if marked and segments:
                written = self._read_folders([f for found in segments.values() for f in found], df.schema)
                (written.select(F.col(f"`{partition_by}`"), key_mark(marked).alias("mark")).distinct()
                 .write.partitionBy(partition_by).parquet(run_dir.replace(self.data_dir, self.keys_dir, 1)))
        else:
            segments = {"*": [run_dir]} if rows else {}
        return segments, rows

    def _commit(self, schema: StructType, segments: dict[str, list[str]], rows: int, info: dict,
                base: dict | None, partition_by: str | None) -> int:
        version = (self.versions() or [0])[-1] + 1
        if base is not None and base.get("version") != version - 1:
            raise RuntimeError(f"{self.root} changed during publish; retry the batch")
        manifest = {
            "version": version,
            "schema": schema.json(),
            "partition_by": partition_by,
            "key_columns": self.key_columns if partition_by else [],
            "segments": segments,
            "info": info,
        }
        self.fs.create_text(f"{self.commits_dir}/{version:012d}.json", json.dumps(manifest))
        if self.view:
            self.point_view(self.view)
        return version

    def point_view(self, view: str) -> None:
        """Let the catalog view ``view`` show the current version.

        Repeating it is harmless, so a publish that was stopped before this step can be made good.
        """
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        part, fields = m["partition_by"], StructType.fromJson(json.loads(m["schema"])).fields
        table = f"{view}_v{m['version']}"
        columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in fields)
        by = ", ".join(map(_name, ["run", part] if part else ["run"]))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, run STRING) USING parquet "
                       f"PARTITIONED BY ({by}) LOCATION {_text(self.data_dir)}")
        found = [self._partition_clause(f, part) for folders in m["segments"].values() for f in folders]
        if found:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(found)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(_name(f.name) for f in fields)} FROM {table}")

    def _partition_clause(self, folder: str, part: str | None) -> str:
        run, _, value = folder[len(self.data_dir) + len("/run="):].partition("/")
        values = f"run = {_text(run)}"
        if part:
            value = unquote(value[len(part) + 1:])
            values += f", {_name(part)} = {'NULL' if value == _NULL_PARTITION else _text(value)}"
        return f"PARTITION ({values}) LOCATION {_text(folder)}"

    def replace(self, df: DataFrame, *, allow_empty: bool = False, info: dict | None = None,
                partition_by: str | None = None) -> PublishResult:
        """Publish ``df`` as the whole new content of the table.

        An empty ``df`` is not published (the current version stays) unless
        ``allow_empty`` is set.
        """
        part = partition_by or self.partition_by
        base = self.manifest()
        segments, rows = self._write(df, part)
        info = dict(info or {}, rows=rows)
        if rows == 0 and not allow_empty:
            return PublishResult(base["version"] if base else None, 0, False, info)
        version = self._commit(df.schema, segments, rows, info, base, part)
        return PublishResult(version, rows, True, info)

    def replace_partitions(self, df: DataFrame, values, *, info: dict | None = None) -> PublishResult:
        """Replace the listed partition values (and any ``df`` writes) with ``df``'s rows.

        A listed partition that receives no rows is removed, so reloading a day
        with nothing in it empties that day. Other partitions are untouched.
        """
        part = self.partition_by
        if not part:
            raise ValueError("replace_partitions needs a partitioned table")
        base = self.manifest()
        segments, rows = self._write(df, part)
        dropped = {partition_dir_name(part, v) for v in values} | set(segments)
        kept = {k: v for k, v in (base["segments"] if base else {}).items() if k not in dropped}
        info = dict(info or {}, rows=rows, partitions=sorted(dropped))
        version = self._commit(df.schema, {**kept, **segments}, rows, info, base, part)
        return PublishResult(version, rows, True, info)

    def append(self, df: DataFrame, *, replacing: Sequence = (), info: dict | None = None) -> PublishResult:
        """Add ``df``'s rows, which have the table's columns, and leave all files as they are.

        The first append makes the table. Appending no rows still publishes ``info``.
        ``replacing`` lists partition values whose earlier rows are dropped with the same step.
        """
        part, base = self.partition_by, self.manifest()
        if base:
            df = df.select(*[F.col(f"`{n.replace('`', '``')}`") for n in self.schema().names])
        added, rows = self._write(df, part)
        gone = {partition_dir_name(part, v) for v in replacing}
        segments = {k: v for k, v in base["segments"].items() if k not in gone} if base else {}
        full = []
        for name, folders in added.items():
            segments[name] = [*segments.get(name, []), *folders]
            full += segments[name] if len(segments[name]) >= MAX_FOLDERS else []
        if full:
            segments |= self._write(self._read_folders(full, df.schema), part)[0]
        info = dict(info or {}, rows=rows)
        return PublishResult(self._commit(df.schema, segments, rows, info, base, part), rows, True, info)

    def last_info(self) -> dict:
        m = self.manifest()
        return m["info"] if m else {}
