"""Writers: versioned Parquet tables with a manifest of what is live, and JDBC append.

A table set lives under one root folder::

    root/versions/<run_id>/<table>/attempt-<id>/     (+ _SUCCESS when complete)
    root/manifests/<number>                          (one file per publication)

A manifest names the live version of every table.  A run writes its tables,
one or all, and only when they are complete does it publish them: it copies
the newest manifest with its own tables replaced, under a temporary name, and
renames it to the next free number, a single atomic step.  So readers never
see a half-written table, tables that change together appear together, and
a load that replaces one table leaves all others as they were.  If another run
took the number first, the manifest is made again from that run's.  Nothing
is ever deleted.  A rerun with the same run id skips the tables whose
``_SUCCESS`` marker shows they were written completely.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from caskledger.session import bounded_tasks


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_fingerprint(spark: SparkSession, paths: list[str], *settings) -> str:
    """A digest of the sizes and modification times of all files in ``paths``, and of the
    ``settings`` on which the result depends."""
    import hashlib

    h = hashlib.sha1(repr(settings).encode() if settings else b"")
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        files, found = fs.listFiles(p, True), []  # also those in partition folders
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()};")
        h.update("".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


class TableSet:
    """Versioned tables under ``root`` with an all-or-nothing switch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/versions/{run_id}/{table}"

    def _complete_attempt(self, run_id: str, table: str) -> str | None:
        fs, folder = _fs(self.spark, self.version_path(run_id, table))
        if not fs.exists(folder):
            return None
        for st in sorted(fs.listStatus(folder), key=lambda x: x.getPath().getName()):
            attempt = st.getPath().toString()
            if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{attempt}/_SUCCESS")):
                return attempt
        return None

    def is_complete(self, run_id: str, table: str) -> bool:
        return self._complete_attempt(run_id, table) is not None

    def write(self, run_id: str, table: str, df: DataFrame, rows: int = 0) -> bool:
        """Write ``table`` of ``run_id`` unless a complete copy exists; True if written.

        ``rows`` tells how many rows the plan of a large table shuffles, see ``bounded_tasks``.

        Every attempt writes into a fresh folder, so an attempt cut short
        leaves its partial files aside and nothing has to be deleted.
        """
        if self.is_complete(run_id, table):
            return False
        attempt = f"{self.version_path(run_id, table)}/attempt-{uuid.uuid4().hex}"
        with bounded_tasks(df.sparkSession, rows):
            df.write.mode("errorifexists").parquet(attempt, compression="zstd")
        return True

    def path_of(self, run_id: str, table: str) -> str:
        attempt = self._complete_attempt(run_id, table)
        if attempt is None:
            raise FileNotFoundError(f"{table} of {run_id} was never written completely")
        return attempt

    def runs_with(self, table: str) -> list[str]:
        """Run ids that hold a complete copy of ``table``, sorted."""
        fs, folder = _fs(self.spark, f"{self.root}/versions")
        if not fs.exists(folder):
            return []
        runs = sorted(st.getPath().getName() for st in fs.listStatus(folder))
        return [r for r in runs if self.is_complete(r, table)]

    def read(self, run_id: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(run_id, table))

    # ---------------------------------------------------------------- manifests
    def _newest_manifest(self) -> tuple[int, dict]:
        fs, folder = _fs(self.spark, f"{self.root}/manifests")
        numbers = [int(st.getPath().getName()) for st in fs.listStatus(folder)
                   if st.getPath().getName().isdigit()] if fs.exists(folder) else []
        if not numbers:
            return 0, {"run": None, "tables": {}}
        return max(numbers), json.loads(read_text(self.spark, f"{self.root}/manifests/{max(numbers):012d}"))

    def _add_manifest(self, number: int, manifest: dict) -> bool:
        """Write a manifest under its number; False when that number is taken."""
        jvm = self.spark._jvm
        staged = f"{self.root}/_staging/{uuid.uuid4().hex}"
        write_text(self.spark, staged, json.dumps(manifest))
        _, source = _fs(self.spark, staged)
        fs, target = _fs(self.spark, f"{self.root}/manifests/{number:012d}")
        fs.mkdirs(target.getParent())
        no_overwrite = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.makeQualified(target).toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            files.rename(fs.makeQualified(source), fs.makeQualified(target), no_overwrite)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
                return False
            raise
        return True

    def live(self) -> dict[str, str]:
        """The run id of the live version of every published table."""
        return self._newest_manifest()[1]["tables"]

    def current(self) -> str | None:
        """The run id of the last publication, or None."""
        return self._newest_manifest()[1]["run"]

    def publish(self, run_id: str, tables: Iterable[str]) -> None:
        """Make the versions that ``run_id`` wrote of ``tables`` live, all in one step."""
        ours = dict.fromkeys(tables, run_id)
        while True:
            number, manifest = self._newest_manifest()
            if manifest["run"] == run_id and manifest["tables"] == manifest["tables"] | ours:
                return
            if self._add_manifest(number + 1, {"run": run_id, "tables": manifest["tables"] | ours}):
                return

    def read_current(self, table: str) -> DataFrame:
        run_id = self.live().get(table)
        if run_id is None:
            raise FileNotFoundError(f"{table} was never published under {self.root}")
        return self.read(run_id, table)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                timeout_seconds: int = 30, properties: dict | None = None) -> None:
    """Bulk-append ``df`` to a relational table over JDBC.

    Each partition opens one connection and sends batched inserts of
    ``batch_size`` rows; ``timeout_seconds`` bounds every statement.  Size the
    number of partitions to the connections the database accepts.
    """
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size))
              .option("queryTimeout", str(timeout_seconds)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
