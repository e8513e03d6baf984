"""Where jobs write: run folders under the cluster's shared checkpoint folder.

Jobs that write snapshots, sinks or checkpoints take an explicit output folder.
When none is given they use a fresh run folder under the folder named by the
session's `spark.checkpoint.dir`, which on a cluster is shared storage that
survives losing an executor. Only a local session without that setting gets a
private temporary folder, created for it here.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions when missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "checkpoints and job output survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tallyline-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job`."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the reliable checkpoint folder and return it.

    Used by iterative jobs so each round's plan starts from stored data
    instead of growing with every round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_counted(df: DataFrame, write: Callable[[DataFrameWriter], None]) -> int:
    """Write `df` with `write`, and return how many rows were written, counted on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("error"))
    return seen.get.get("rows", 0)


def write_snapshot(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table under `folder/<name>`, then a manifest last.

    Readers go through the manifest, so a run that fails midway leaves no
    snapshot that looks complete. Returns the table folders.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode("error").format(fmt).save(path)
        paths[name] = path
    manifest = json.dumps({"format": fmt, "tables": paths})
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.mode("error").text(
        f"{folder}/_manifest"
    )
    return paths


def read_manifest(spark: SparkSession, folder: str) -> dict:
    rows = spark.read.text(f"{folder}/_manifest").collect()
    return json.loads(rows[0][0])


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV with a header and return the file's rows.

    Quotes inside a cell are doubled, as spreadsheets and CSV readers expect:
    with a backslash before them the cell would end there, and the rest of its
    text could start a formula. White space at the ends of cells stays.
    """
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("error").options(**options).csv(path)
    return df.sparkSession.read.schema(df.schema).options(multiLine="true", **options).csv(path)
