"""Streaming sources over the raw tables and an idempotent update-log sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.sources.sinks import TableSet
from caskledger.sources.tables import conform, schema_ddl, table_path


#: Bytes of new files that one micro-batch takes.  Every batch costs several jobs and a commit of
#: the state, so small files are taken together; one larger than this is a batch of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, base_dir: str, name: str,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The raw table ``name`` of ``base_dir`` as a stream of new files.

    The table is either a folder of Parquet files that keeps receiving new
    ones, or a single Parquet file; each trigger takes files not seen before
    up to ``batch_bytes``, at least one.
    """
    path = table_path(base_dir, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = (spark.readStream.schema(schema_ddl(name))
              .option("maxBytesPerTrigger", str(batch_bytes)))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        raw = reader.parquet(path)
    else:
        raw = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return conform(raw, name)


def batch_run_id(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class UpdateLog:
    """Sink for update-mode aggregations: every micro-batch's changed rows.

    Each batch is stored under its batch id and a replayed batch id is
    skipped, so the sink is exactly-once together with the query
    checkpoint.  The current table is, per key, the row of the latest batch.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.ts = TableSet(spark, root)
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ts.write(batch_run_id(batch_id), "updates",
                      batch.withColumn("_batch_id", F.lit(batch_id)))

    def current(self, schema: str) -> DataFrame:
        runs = self.ts.runs_with("updates")
        if not runs:
            return self.spark.createDataFrame([], schema)
        out = self.spark.read.parquet(*[self.ts.path_of(r, "updates") for r in runs])
        if len(runs) == 1:  # a batch holds a key once, so all rows are the latest
            return out.drop("_batch_id")
        latest = F.max("_batch_id").over(Window.partitionBy(*self.keys))
        return (out.withColumn("_latest", latest).where(F.col("_batch_id") == F.col("_latest"))
                .drop("_batch_id", "_latest"))
