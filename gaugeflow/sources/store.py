"""The table store: where ingest and the bot commands keep their tables.

Fact tables (readings, logs, rejects, the message ledger, announcements) are Parquet partitioned
by ``arrival_date`` and ``batch``. A batch writes only its own partitions with dynamic partition
overwrite, so a retried batch replaces its earlier attempt instead of appending to it.

Dimension tables (sensors, gateways, rules, subscribers, ...) are written whole as a new version
per batch under ``<table>/v=<batch>``. A batch reads the latest complete version older than its
own, so a retry sees the same input as the first attempt. A store keeps the last few of the versions
that it wrote itself and removes the older ones, which no retry can need.

An existing history (for example a readings table kept elsewhere) can be attached as a base path;
reads of that table then union the base with the store's own partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.sources.schemas import TABLES

FACTS = ("readings", "logs", "rejects", "messages", "announcements")

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("branch", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ANNOUNCEMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("arrival", T.TimestampNTZType()),
])

FACT_SCHEMAS = {"readings": TABLES["readings"], "logs": TABLES["logs"], "rejects": TABLES["rejects"],
                "messages": MESSAGES, "announcements": ANNOUNCEMENTS}

#: Versions kept of those a store wrote: the newest, the one a retry starts from, and some for running readers.
KEPT_VERSIONS = 10

PARTITION_FIELDS = [T.StructField("arrival_date", T.DateType()), T.StructField("batch", T.LongType())]


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    base: dict[str, str] = field(default_factory=dict)
    written: dict[str, list[int]] = field(default_factory=dict)  # versions by table, as far as they are kept

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- filesystem helpers (metadata only) -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def stage(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch's intermediate rows once, to be read by several outputs."""
        df.write.mode("overwrite").parquet(f"{self.path('_staging')}/batch={batch}")
        return self.spark.read.parquet(f"{self.path('_staging')}/batch={batch}")

    def drop_stage(self, batch: int) -> None:
        """Remove what ``stage`` wrote for the batch, once all outputs are written."""
        fs, p = self._fs(f"{self.path('_staging')}/batch={batch}")
        fs.delete(p, True)

    def versions(self, name: str) -> list[int]:
        """Complete versions of a dimension table (those with a success marker), ascending."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v="):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(n[2:]))
        return sorted(out)

    # -- facts --------------------------------------------------------------------------------
    def read_fact(self, name: str) -> DataFrame:
        schema = FACT_SCHEMAS[name]
        full = T.StructType(list(schema.fields) + PARTITION_FIELDS)
        parts = []
        if self.exists(self.path(name)):
            parts.append(self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name)).select(*schema.fieldNames()))
        if name in self.base:
            parts.append(self.spark.read.schema(schema).parquet(self.base[name]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_fact_days(self, name: str, first: str, end: str) -> DataFrame:
        """The store's own rows with arrival dates from ``first`` to before ``end``; only these partitions are read."""
        schema = FACT_SCHEMAS[name]
        full = T.StructType(list(schema.fields) + PARTITION_FIELDS)
        rows = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        dates = (F.col("arrival_date") >= F.lit(first).cast("date")) & (F.col("arrival_date") < F.lit(end).cast("date"))
        return rows.filter(dates).select(*schema.fieldNames())

    def write_fact(self, name: str, df: DataFrame, batch: int, date_col: str) -> None:
        """Write one batch's rows of a fact table, replacing that batch's earlier attempt."""
        schema = FACT_SCHEMAS[name]
        out = df.select(*schema.fieldNames(), F.to_date(F.col(date_col)).alias("arrival_date"),
                        F.lit(batch).cast("long").alias("batch"))
        # A date's rows are gathered before the write, so files follow dates and size, not the number of tasks.
        (out.hint("rebalance", "arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_date", "batch").parquet(self.path(name)))

    def replace_fact_day(self, name: str, df: DataFrame, day: str, batch: int, date_col: str) -> None:
        """Replace every row of one arrival date of a fact table with ``df`` (rows of that date).

        A row stays with the batch that the message ledger has for it, so a later retry of that batch
        replaces it instead of adding it again. Rows that the ledger lacks go to ``batch``.
        """
        schema = FACT_SCHEMAS[name]
        out = df.filter(F.to_date(F.col(date_col)) == F.lit(day).cast("date")).select(*schema.fieldNames())
        if self.exists(self.path("messages")):
            ledger = self.spark.read.option("basePath", self.path("messages")).parquet(self.path("messages"))
            first = ledger.filter(F.col("arrival_date") == F.lit(day).cast("date")).groupBy(F.col("seq").alias("_seq")).agg(F.min("batch").alias("_batch"))
            out = out.join(first, F.col("_seq") == F.col("seq" if "seq" in schema.fieldNames() else "id"), "left")
        else:
            out = out.withColumn("_batch", F.lit(None))
        out = out.select(*schema.fieldNames(), F.coalesce("_batch", F.lit(batch)).cast("long").alias("batch"))
        # Static overwrite: the whole date folder is replaced, whichever batches wrote it before. A batch's rows
        # are gathered first, so that each batch has few files.
        (out.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch")
         .parquet(f"{self.path(name)}/arrival_date={day}"))

    # -- dimensions ---------------------------------------------------------------------------
    def read_dim(self, name: str, before: int | None = None) -> DataFrame | None:
        """The latest complete version of a dimension, optionally older than version ``before``."""
        vs = [v for v in self.versions(name) if before is None or v < before]
        if vs:
            return self.spark.read.parquet(f"{self.path(name)}/v={vs[-1]}")
        if name in self.base:
            return self.spark.read.schema(TABLES[name]).parquet(self.base[name])
        return None

    def write_dim(self, name: str, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/v={version}")
        own = self.written.setdefault(name, [])
        own[:] = [v for v in own if v != version] + [version]
        while len(own) > KEPT_VERSIONS:
            fs, p = self._fs(f"{self.path(name)}/v={own.pop(0)}")
            fs.delete(p, True)

    def write_table(self, name: str, df: DataFrame) -> None:
        """A table rewritten whole on every run, such as the outbox."""
        df.write.mode("overwrite").parquet(self.path(name))

    def write_run(self, name: str, df: DataFrame, run: int, *by: str) -> None:
        """What one run of a job adds to a table; running it again replaces that."""
        out = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (out.partitionBy(*by) if by else out).parquet(f"{self.path(name)}/run={run}")

    def read_run(self, name: str, run: int, schema: T.StructType | None = None) -> DataFrame:
        """What a run wrote; with ``schema`` also if that was nothing."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path(name)}/run={run}")

    def stored_before(self, name: str, batch: int) -> DataFrame:
        """(id, arrival_date) of the rows that earlier batches added to a fact table with ids."""
        if not self.exists(self.path(name)):
            return self.spark.createDataFrame([], "id long, arrival_date date")
        full = T.StructType(list(FACT_SCHEMAS[name].fields) + PARTITION_FIELDS)
        rows = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        return rows.filter(F.col("batch") < batch).select("id", "arrival_date")

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
