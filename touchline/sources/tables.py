"""Layered tables on any storage Spark can write.

Every write goes to a new folder under ``<root>/<layer>/<name>`` (layers ``raw``,
``stage``, ``rejects``, ``analytics``).  A small state file then names the folders
that make up each table, so a change of one or of many tables becomes visible at
once, and output of a stopped run never does.  A query planned on an earlier state
goes on reading that state's folders.  Rejected rows are headed CSV.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark setting that names the root folder of this library's layered tables.
WAREHOUSE_SETTING = "spark.touchline.warehouse"

# CSV options that keep rejected rows exactly as they were: no trimming, NULL
# written as \N and empty text as "", so the two stay distinct when read back.
REJECT_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
}


def source_table(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Read ``<source_dir>/<entity>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{entity}.parquet")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails when there is one already.

    The file gets its name once it is whole, so nobody reads a part of it."""
    hpath, fs = _hadoop_path(spark, path)
    unnamed, _ = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.part")
    stream = fs.create(unnamed, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(unnamed, hpath):
        fs.delete(unnamed, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    hpath, fs = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times): it
    changes whenever the data at ``path`` is rewritten."""
    hpath, fs = _hadoop_path(spark, path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


class MissingTableError(RuntimeError):
    """A table that no finished write has made."""


@dataclass(frozen=True)
class Table:
    """The folders that make up a table, its rows, and what it was made ``by`` (a run, or a digest of its input)."""

    folders: tuple[str, ...]
    rows: int
    by: str = ""

    def plus(self, other: Table) -> Table:
        """This table with the rows of ``other`` after its own."""
        return Table(self.folders + other.folders, self.rows + other.rows, self.by)


@dataclass(frozen=True)
class State:
    """All tables at one time, by ``layer/name``, and the deliveries that they hold."""

    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()

    def folders(self) -> set[str]:
        return {folder for table in self.tables.values() for folder in table.folders}


class TableStore:
    """Tables under one root folder, with their earlier states.

    Folders that this process wrote and has replaced are deleted after ``keep_seconds``.  Until then, queries
    begun on them can finish and ``restore`` can bring them back.  Folders of other processes are left to the
    storage's own clean-up."""

    KEEP_SECONDS = 24 * 3600
    _lock = threading.RLock()
    #: Folders written by this process, with the time when they were replaced.
    _written: dict[str, float | None] = {}

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", keep_seconds: float = KEEP_SECONDS) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.keep_seconds = keep_seconds

    def _state_path(self, number: int) -> str:
        return f"{self.root}/_states/{number:012d}.json"

    def state(self, number: int | None = None) -> State:
        """The state with that number, or the latest."""
        if number is None:
            folder, fs = _hadoop_path(self.spark, f"{self.root}/_states")
            found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            number = max((int(n.removesuffix(".json")) for n in found if n.endswith(".json")), default=0)
        if not number:
            return State()
        kept = json.loads(read_text(self.spark, self._state_path(number)))
        tables = {n: Table(tuple(t["folders"]), t["rows"], t["by"]) for n, t in kept["tables"].items()}
        return State(number, tables, tuple(kept["deliveries"]))

    def commit(self, tables: Mapping[str, Table], delivery: str | None = None) -> State:
        """Make ``tables`` (by ``layer/name``) current, all at once, and record the delivery they come from."""
        with self._lock:
            now = self.state()
            deliveries = now.deliveries + ((delivery,) if delivery else ())
            return self._save(State(now.number + 1, {**now.tables, **tables}, deliveries))

    def restore(self, number: int) -> State:
        """Bring every table back to what it held in an earlier state, all at once.  Deliveries that came
        later count as new again."""
        with self._lock:
            earlier = self.state(number)
            return self._save(State(self.state().number + 1, earlier.tables, earlier.deliveries))

    def _save(self, state: State) -> State:
        kept = {"tables": {n: asdict(t) for n, t in state.tables.items()}, "deliveries": state.deliveries}
        write_new_text(self.spark, self._state_path(state.number), json.dumps(kept))
        self._clean(state)
        return state

    def _clean(self, state: State) -> None:
        current, now = state.folders(), time.time()
        for folder, since in list(self._written.items()):
            if not folder.startswith(f"{self.root}/"):
                continue
            if folder.removeprefix(f"{self.root}/") in current:
                self._written[folder] = None
            elif since is None:
                self._written[folder] = now
            elif now - since >= self.keep_seconds:
                hpath, fs = _hadoop_path(self.spark, folder)
                fs.delete(hpath, True)
                del self._written[folder]

    def find(self, layer: str, name: str, state: State | None = None) -> Table | None:
        return (state or self.state()).tables.get(f"{layer}/{name}")

    def _known(self, layer: str, name: str, state: State | None = None) -> Table:
        table = self.find(layer, name, state)
        if table is None:
            raise MissingTableError(f"no finished write of {layer}.{name} under {self.root}")
        return table

    def _paths(self, table: Table) -> list[str]:
        return [f"{self.root}/{folder}" for folder in table.folders]

    def load(self, table: Table) -> DataFrame:
        """The rows of a table, or of a write that is not current yet."""
        return self.spark.read.format(self.fmt).load(self._paths(table))

    def read(self, layer: str, name: str, state: State | None = None) -> DataFrame:
        """The table as it is now, or as it was in ``state``."""
        return self.load(self._known(layer, name, state))

    def sql(self, text: str, names: Iterable[str], layer: str = "stage") -> DataFrame:
        """Run a query in which tables of a layer go by their own ``names``.

        The names exist in a Spark session of the query's own, with the caller's settings, and are dropped
        once it is planned.  So they hide nothing that the caller's session calls by the same name."""
        own = self.spark.newSession()
        for setting, value in self.spark.conf.getAll.items():
            if own.conf.isModifiable(setting):
                own.conf.set(setting, value)
        names, state = list(names), self.state()
        for name in names:
            own.read.format(self.fmt).load(self._paths(self._known(layer, name, state))).createOrReplaceTempView(name)
        try:
            return own.sql(text)
        finally:
            for name in names:
                own.catalog.dropTempView(name)

    def write(self, df: DataFrame, layer: str, name: str, by: str = "") -> Table:
        """Write ``df`` to a new folder, which ``commit`` can make a table or a part of one.  Rows are counted
        while they are written."""
        folder = f"{layer}/{name}/{uuid.uuid4().hex}"
        fmt, options = ("csv", REJECT_CSV_OPTIONS) if layer == "rejects" else (self.fmt, {"compression": "zstd"})
        rows = write_counted(df, f"{self.root}/{folder}", fmt, options)
        self._written[f"{self.root}/{folder}"] = time.time()
        return Table((folder,), rows, by)

    def overwrite(self, df: DataFrame, layer: str, name: str, by: str = "") -> int:
        """Replace the table with ``df``; returns the number of rows written."""
        table = self.write(df, layer, name, by)
        self.commit({f"{layer}/{name}": table})
        return table.rows

    def read_rejects(self, entity: str, schema: T.StructType | None = None) -> DataFrame:
        """Rejected rows of an entity, as text or in the columns of ``schema``."""
        reader = self.spark.read.options(**REJECT_CSV_OPTIONS).option("multiLine", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(self._paths(self._known("rejects", f"{entity}_stage_errors")))


def write_counted(df: DataFrame, path: str, fmt: str, options: Mapping[str, str]) -> int:
    """Write ``df`` to a new folder and return its number of rows."""
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.format(fmt).options(**options).save(path)
    return int(observation.get["rows"])


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for layered tables: ``spark.touchline.warehouse`` if set, else a
    ``touchline`` folder in Spark's SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/touchline"
    return root


def warehouse_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store holding the layers built from ``source_dir``.

    Each source folder gets its own subfolder, so runs over different inputs never
    overwrite each other's tables."""
    source = source_dir.rstrip("/")
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return TableStore(spark, f"{warehouse_root(spark)}/{os.path.basename(source)}-{tag}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder beside the layered tables is used, which
    lies on the same shared storage as the warehouse."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target
