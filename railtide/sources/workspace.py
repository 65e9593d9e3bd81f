"""Shared scratch space, plus checkpointing and caching helpers for reusing a DataFrame."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CACHE_BYTES_SETTING = "spark.railtide.cacheBytesPerCore"
DEFAULT_CACHE_BYTES = 2**29

_cache_reservations: list[int] = []
_cache_reservations_changed = threading.Condition()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or create_temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def create_temporary_folder(master: str) -> str:
    """Create a temporary folder on the driver. Raises unless Spark is running in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="railtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the shared folder, by default for a job with no configured output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed.

    By default Spark does not optimize a skewed join at the end of a cached plan; use ``materialize`` in that case.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def cache_room(spark: SparkSession, claim: int) -> Iterator[None]:
    """Reserve ``claim`` bytes of cache for the block, waiting until they fit alongside other threads' reservations.

    This stops concurrent iterative workloads from evicting each other's cached data to disk. A block whose
    reservation exceeds the total capacity runs alone.
    """
    capacity_bytes = (
        int(spark.conf.get(CACHE_BYTES_SETTING, str(DEFAULT_CACHE_BYTES)))
        * spark.sparkContext.defaultParallelism
    )
    with _cache_reservations_changed:
        _cache_reservations_changed.wait_for(
            lambda: not _cache_reservations
            or sum(_cache_reservations) + claim <= capacity_bytes
        )
        _cache_reservations.append(claim)
    try:
        yield
    finally:
        with _cache_reservations_changed:
            _cache_reservations.remove(claim)
            _cache_reservations_changed.notify_all()
