"""Utilities for small control files and scratch tables on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temporary_tables: ContextVar[list["Scratch"] | None] = ContextVar(
    "temporary_tables", default=None
)


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def children(self) -> list["Location"]:
        """List this directory's direct children, excluding dotfiles. Return an empty list if it does not exist."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        ]
        return [self / name for name in names if not name.startswith(".")]

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> None:
        """Atomically create a small file if it does not already exist."""
        if self.exists():
            return
        parent_dir = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_file._hadoop_path, self._hadoop_path):
            raise OSError(f"could not create {self.path}")
        self._is_own = True

    def discard(self) -> None:
        """Delete this file or scratch directory. Raise ``PermissionError`` if this instance did not create it."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._hadoop_path, True)


class Scratch(Location):
    """A uniquely named directory for intermediate results."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self._is_own = True

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to this directory as Parquet and return a DataFrame that reads them back."""
        rows.write.parquet(self.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptide-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_dir(spark: SparkSession, label: str) -> Scratch:
    """Return a new scratch directory under the checkpoint root."""
    return Scratch(get_checkpoint_root(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the rows once, write them to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics,
    so a join broadcasts the table only when it is small and can otherwise split skewed partitions.
    """
    return _track_temporary_table(create_scratch_dir(rows.sparkSession, label)).store(
        rows
    )


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate tables it materialized."""
    with temporary_tables():
        df = build_fn()
        table = create_scratch_dir(df.sparkSession, label)
        materialized_df = table.store(df)
    _track_temporary_table(table)
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track tables materialized inside the context and delete them on exit. They must not be read afterwards."""
    tables: list[Scratch] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table.discard()


def _track_temporary_table(table: Scratch) -> Scratch:
    if (tables := _temporary_tables.get()) is not None:
        tables.append(table)
    return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for reuse across actions and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
