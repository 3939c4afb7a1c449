"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and has a measured size that
downstream joins can use to decide whether to broadcast it.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rxreach.filesystem import OwnedDirectory
from rxreach.functions.sql_text import quoted

# Spark compares its broadcast threshold to compressed sizes, but the sizes measured here are uncompressed.
USUAL_COMPRESSION = 4
MAX_BROADCAST_BYTES = 256 * 2**20

_active_scope: ContextVar[list[OwnedDirectory] | None] = ContextVar(
    "open_scope", default=None
)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxreach-"))
    return sc.getCheckpointDir()


def create_owned_folder(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """Like ``create_scratch_folder``, but return a handle so the caller can remove the folder early."""
    folder = OwnedDirectory(
        spark,
        f"{_scratch_root(spark).rstrip('/')}/rxreach-{purpose}-{uuid.uuid4().hex}",
    )
    scope = _active_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder, removed when the enclosing ``scratch_scope`` (or, without one, the application) exits."""
    return create_owned_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in the block on exit, so repeated jobs and streams do not accumulate them.

    DataFrames built inside the block must be written out before it exits.
    """
    created_folders: list[OwnedDirectory] = []
    token = _active_scope.set(created_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether an uncompressed size fits the session's broadcast join threshold, allowing for compression."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return size_in_bytes <= min(threshold * USUAL_COMPRESSION, MAX_BROADCAST_BYTES)


def measured_write(
    frame: DataFrame, write: Callable[[DataFrame], None], **totals: Column
) -> dict[str, Any]:
    """Run ``write`` and return the row count (``rows``) and ``totals`` observed during the write.

    Totals default to 0 for empty input.
    """
    metrics = {"rows": F.expr("count(*)"), **totals}
    observation = Observation()
    write(
        frame.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    observed_metrics = observation.get
    return {name: observed_metrics.get(name) or 0 for name in metrics}


def _variable_size_exprs(expr: str, kind: DataType) -> list[str]:
    """Return SQL expressions that sum to a value's estimated size beyond its fixed 8-byte slot."""
    if isinstance(kind, (StringType, BinaryType)):
        return [f"coalesce(octet_length({expr}), 0)"]
    if isinstance(kind, StructType):
        return [_row_size_sql(kind, f"{expr}.")]
    if isinstance(kind, MapType):
        return [f"coalesce(octet_length(to_json({expr})), 0)"]
    if isinstance(kind, ArrayType):
        element_exprs = _variable_size_exprs("item", kind.elementType)
        sum_exprs = [
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {term}), 0)"
            for term in element_exprs
        ]
        return [f"8L * coalesce(array_size({expr}), 0)", *sum_exprs]
    return []


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    size_exprs = [
        term
        for field in schema
        for term in _variable_size_exprs(prefix + quoted(field.name), field.dataType)
    ]
    return " + ".join([f"{8 + 8 * len(schema)}L", *size_exprs])


@dataclass(frozen=True)
class Staged:
    """A materialized scratch table with its uncompressed size and requested totals."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    totals: dict[str, Any]
    folder: OwnedDirectory

    def drop(self) -> None:
        """Delete the table's files now. DataFrames that depend on it must not be evaluated afterwards."""
        self.folder.remove()

    def read_by(self, spark: SparkSession) -> "Staged":
        return replace(
            self, frame=spark.read.schema(self.frame.schema).parquet(self.folder.path)
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, and therefore to sort in a single task."""
        return fits_broadcast(self.frame.sparkSession, self.size_in_bytes)


def stage(frame: DataFrame, **totals: Column) -> Staged:
    """Materialize ``frame`` as a scratch table, collecting its row count, size and ``totals`` in the same pass."""
    spark, schema = frame.sparkSession, frame.schema
    folder = create_owned_folder(spark, "stage")
    metrics = measured_write(
        frame,
        lambda df: df.write.mode("append").parquet(folder.path),
        size_in_bytes=F.expr(f"sum({_row_size_sql(schema)})"),
        **totals,
    )
    staged_df = spark.read.schema(schema).parquet(folder.path)
    return Staged(
        staged_df, metrics.pop("rows"), metrics.pop("size_in_bytes"), metrics, folder
    )
