"""Where jobs keep what they write, and versioned snapshots.

Jobs write under one shared root: the folder the session names in
``spark.checkpoint.dir`` (on a cluster, a shared file system), or else a
folder inside the session's warehouse directory, which only a local session may use.

A snapshot is a Parquet folder per version plus a manifest row per committed
version.  A new version is always written to a fresh attempt folder and only
becomes visible once its manifest row is appended, so a reader never sees a
half-written version and a writer never overwrites the version it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def store_root(spark: SparkSession) -> str:
    """The shared folder jobs write to."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_berth"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint()`` writes to; set under the store root only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{store_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


# Version of the on-disk layout of everything jobs write; a layout change
# gets a new folder so no job reads what an older layout wrote.
LAYOUT = "berth-4"


def job_folder(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), LAYOUT, *parts])


def new_run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run used, for outputs that are written once."""
    return job_folder(spark, *parts, f"run-{uuid.uuid4().hex}")


class SnapshotStore:
    """Versioned snapshots of one table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.manifest_path = f"{self.folder}/_manifest"

    def _entries(self) -> list:
        """All committed versions (one small row each), read once per call."""
        try:
            return self.spark.read.schema(MANIFEST).json(self.manifest_path).collect()
        except Exception as exc:  # no manifest folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    @staticmethod
    def _latest_of(entries: list) -> tuple[int, str, str] | None:
        if not entries:
            return None
        row = max(entries, key=lambda r: (r["version"], r["committed_at"]))
        return int(row["version"]), row["path"], row["token"]

    @staticmethod
    def _find_in(entries: list, token: str) -> tuple[int, str] | None:
        rows = sorted((r for r in entries if r["token"] == token), key=lambda r: r["version"])
        return (int(rows[0]["version"]), rows[0]["path"]) if rows else None

    def latest(self, token_start: str = "") -> tuple[int, str, str] | None:
        """(version, path, token) of the newest committed version whose token starts so, or None."""
        return self._latest_of([row for row in self._entries() if row["token"].startswith(token_start)])

    def find(self, token: str) -> tuple[int, str] | None:
        """The committed version written for ``token``, if any (makes writes restartable)."""
        return self._find_in(self._entries(), token)

    def read(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_latest(self, schema: T.StructType | None = None) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.read(latest[1], schema)

    def commit(self, df: DataFrame, token: str, sort_by: list[str] | None = None) -> tuple[int, str]:
        """Write ``df`` as the next version unless ``token`` was already committed.

        ``token`` names the inputs of the version (e.g. the base version and
        the log watermark); re-running a job after a stop finds the version
        already written for the same inputs and returns it instead of writing
        a second one.
        """
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        return self._publish(token, lambda path: out.write.parquet(path))

    def commit_tables(self, tables: dict[str, DataFrame], token: str) -> tuple[int, str]:
        """Write several tables as one version: each to a folder of its name inside the version's path.

        Readers see the new version of all of them or, after a stop between
        two writes, still the old version of all of them.
        """

        def write(path: str) -> None:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}")

        return self._publish(token, write)

    def _publish(self, token: str, write: Callable[[str], None]) -> tuple[int, str]:
        entries = self._entries()
        done = self._find_in(entries, token)
        if done is not None:
            return done
        latest = self._latest_of(entries)
        version = 1 if latest is None else latest[0] + 1
        path = f"{self.folder}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        write(path)
        row = [(version, path, token, datetime.now(timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, MANIFEST).coalesce(1).write.mode("append").json(self.manifest_path)
        return version, path
