"""Table store: immutable snapshot folders published through an append-only commit log.

A write never touches published data.  Each table version is written to a new
snapshot folder; a refresh then appends one *publish* entry naming every table
it replaces (and, for per-year publication, the years it replaces; none for an
append).  Readers resolve the latest published snapshot of each table with the
replaced years and appended rows on top of it, so a half-written folder is never read, a failed year keeps its
old contents, and an interrupted refresh can be resumed from the snapshots it
recorded as *staged*.  The log is a small JSON dataset written by Spark with
one file per entry; only its few rows ever reach the driver.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = (
    "seq bigint, run_id string, action string, table_name string, path string, "
    "years array<int>, schema_json string, partition_by string, job string"
)


@dataclass(frozen=True)
class Snapshot:
    table_name: str
    path: str
    schema_json: str
    partition_by: str | None


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}"


class TableStore:
    """Tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._rows: list | None = None

    # ------------------------------------------------------------ log
    def _append_log(self, rows: list[dict]) -> None:
        seq = time.time_ns()
        full = [
            {
                "seq": seq + i,
                "run_id": r.get("run_id"),
                "action": r["action"],
                "table_name": r.get("table_name"),
                "path": r.get("path"),
                "years": r.get("years"),
                "schema_json": r.get("schema_json"),
                "partition_by": r.get("partition_by"),
                "job": r.get("job"),
            }
            for i, r in enumerate(rows)
        ]
        df = self.spark.createDataFrame(full, LOG_SCHEMA).coalesce(1)
        df.write.mode("append").json(self.log_path)
        self._rows = None

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)

    def _log_rows(self) -> list:
        """Log entries in commit order; cached until this store object appends again."""
        if self._rows is None:
            try:
                self._rows = sorted(self.log().collect(), key=lambda r: r.seq)
            except Exception as exc:  # no log yet: an empty store
                if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                    return []
                raise
        return self._rows

    def refresh(self) -> None:
        """Forget the cached log so the next read sees entries other writers appended."""
        self._rows = None

    # ------------------------------------------------------------ writing
    def stage(
        self, table_name: str, df: DataFrame, run_id: str, partition_by: str | None = None, arranged: bool = False
    ) -> Snapshot:
        """Write ``df`` to a fresh snapshot folder and record it as staged for ``run_id``.

        ``partition_by`` names one column, or several with commas between them.  Rows
        are first brought together by it, in pieces of about equal size, so that the
        number of files follows the data.  ``arranged`` rows are written as they lie.
        """
        path = f"{self.root}/{table_name}/{run_id}-{uuid.uuid4().hex[:8]}"
        columns = partition_by.split(",") if partition_by else []
        if columns and not arranged:
            df = df.hint("rebalance", *columns)
        writer = df.write.mode("errorifexists")
        if columns:
            writer = writer.partitionBy(*columns)
        writer.parquet(path)
        snap = Snapshot(table_name, path, df.schema.json(), partition_by)
        self._append_log(
            [
                {
                    "run_id": run_id,
                    "action": "staged",
                    "table_name": table_name,
                    "path": path,
                    "schema_json": snap.schema_json,
                    "partition_by": partition_by,
                }
            ]
        )
        return snap

    def begin(self, run_id: str, tables: list[str], job: str | None = None) -> None:
        """Note that a run starts.  Only a run of the same ``job``, which names its kind and input, may resume it."""
        self._append_log([{"run_id": run_id, "action": "begin", "table_name": ",".join(tables), "job": job}])

    def abandon(self, run_id: str) -> None:
        """Note that nothing may resume a run, because what it staged failed its checks."""
        self._append_log([{"run_id": run_id, "action": "abandoned"}])

    def publish(self, run_id: str, snapshots: list[Snapshot], years: dict[str, list[int]] | None = None) -> None:
        """Make the snapshots current in one log entry.

        ``years`` limits a table to replacing those years; an empty list replaces
        none, so the rows are added to those already there.
        """
        years = years or {}
        self._append_log(
            [
                {
                    "run_id": run_id,
                    "action": "publish",
                    "table_name": s.table_name,
                    "path": s.path,
                    "years": years.get(s.table_name),
                    "schema_json": s.schema_json,
                    "partition_by": s.partition_by,
                }
                for s in snapshots
            ]
        )

    def adopt(self, other: TableStore, names: list[str]) -> None:
        """Publish the current tables of another store here.  Nothing is copied: snapshots never change, so both read the same."""
        fields = ("run_id", "action", "table_name", "path", "years", "schema_json", "partition_by")
        published = [r for r in other._log_rows() if r.action == "publish" and r.table_name in names]
        self._append_log([{f: r[f] for f in fields} for r in published])

    # ------------------------------------------------------------ reading
    def unfinished_run(self, job: str) -> tuple[str, list[str], dict[str, Snapshot]] | None:
        """The latest run, if it was of this ``job`` and never ended: (run_id, planned tables, staged snapshots)."""
        rows = self._log_rows()
        ended = {r.run_id for r in rows if r.action in ("publish", "abandoned")}
        begun = [r for r in rows if r.action == "begin"]
        if not begun or begun[-1].run_id in ended or begun[-1].job != job:
            return None
        last = begun[-1]
        later_publish = any(r.action == "publish" and r.seq > last.seq for r in rows)
        if later_publish:
            return None
        staged = {
            r.table_name: Snapshot(r.table_name, r.path, r.schema_json, r.partition_by)
            for r in rows
            if r.run_id == last.run_id and r.action == "staged"
        }
        return last.run_id, (last.table_name or "").split(","), staged

    def tables(self) -> list[str]:
        return sorted({r.table_name for r in self._log_rows() if r.action == "publish"})

    def read(self, table_name: str) -> DataFrame:
        """The current contents of a table: latest full snapshot plus later replaced years and appended rows."""
        rows = [r for r in self._log_rows() if r.action == "publish" and r.table_name == table_name]
        if not rows:
            raise KeyError(f"table {table_name!r} has never been published under {self.root}")
        schema = StructType.fromJson(json.loads(rows[-1].schema_json))
        # Snapshots from the latest full one on, each with the years that a later one replaced.
        layers: list[tuple] = []
        for r in rows:
            if r.years is None:
                layers = []
            for _, replaced in layers:
                replaced.update(r.years or [])
            layers.append((r, set()))
        parts: list[DataFrame] = []
        for r, replaced in layers:
            if r.years and replaced.issuperset(r.years):
                continue
            part = self.spark.read.schema(schema).parquet(r.path)
            if r.years:
                part = part.where(F.col("year").isin([y for y in r.years if y not in replaced]))
            elif replaced:
                part = part.where(~F.col("year").isin(list(replaced)))
            parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*schema.fieldNames())
