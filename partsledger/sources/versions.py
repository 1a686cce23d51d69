"""Tables that change together: a run writes new folders, then one marker that names them.

A store holds ``<table>/run=<run>``, which is never changed once written, and
``commits/<number>.json``, which lists the runs that make up each table.
Readers follow the newest marker. The marker appears whole, by a rename that
fails if its number is taken, so a run that stops early or loses against
another leaves every table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Store:
    """The tables of one store as of its newest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        newest = max(self._markers(), default=None)
        self.number = -1 if newest is None else int(newest.split(".")[0])
        self.tables: dict[str, list[str]] = {}
        self.schemas: dict[str, str] = {}
        self.notes: dict[str, str] = {}
        if newest is not None:
            state = json.loads(spark.read.text(f"{self.path}/commits/{newest}", wholetext=True).first().value)
            self.tables, self.schemas, self.notes = state["tables"], state["schemas"], state["notes"]
        self._begin()

    def _begin(self) -> None:
        """Later runs sort after earlier ones."""
        self.run = f"{self.number + 1:09d}-{uuid.uuid4().hex}"

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _markers(self) -> list[str]:
        folder = self._hadoop_path(f"{self.path}/commits")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        return [n for n in names if n.endswith(".json") and not n.startswith((".", "_"))]

    def folder(self, table: str) -> str:
        """Where this run writes a table."""
        return f"{self.path}/{table}/run={self.run}"

    def _read(self, table: str, runs: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.schemas[table])).add("run", "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}")
        return reader.parquet(*[f"{self.path}/{table}/run={run}" for run in runs])

    def read(self, table: str) -> DataFrame:
        """A table as committed, with the ``run`` that wrote each row."""
        return self._read(table, self.tables[table])

    def write(self, table: str, rows: DataFrame, *partitions: str) -> DataFrame:
        """Write ``rows`` for the next commit and read them back."""
        rows.write.partitionBy(*partitions).parquet(self.folder(table))
        self.schemas.setdefault(table, rows.schema.json())
        return self._read(table, [self.run]).drop("run")

    def commit(self, added: list[str], replaced: list[str] = (), notes: dict[str, str] | None = None) -> None:
        """Make the written tables visible at once: ``added`` ones extend what is there, ``replaced`` ones take its place.

        Raises if another run has committed since this store was opened.
        """
        tables = self.tables | {t: [*self.tables.get(t, []), self.run] for t in added} | {t: [self.run] for t in replaced}
        state = {"tables": tables, "schemas": self.schemas, "notes": self.notes | (notes or {})}
        context, jvm = self.spark.sparkContext, self.spark.sparkContext._jvm
        draft, marker = self._hadoop_path(f"{self.path}/drafts/{self.run}.json"), self._hadoop_path(f"{self.path}/commits/{self.number + 1:09d}.json")
        configuration = context._jsc.hadoopConfiguration()
        files = draft.getFileSystem(configuration)
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        files.mkdirs(marker.getParent())
        options = context._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), configuration).rename(draft, marker, options)
        self.number, self.tables, self.notes = self.number + 1, tables, state["notes"]
        self._begin()
