"""Tune partition sizes so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. An ad row takes about ten bytes compressed but over a hundred
in a sort or hash table, so with the default settings a task would hold gigabytes and spill.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spendloom.storage.files import total_bytes

TASK_BYTES = 8 * 2**20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_lock = Lock()
# Maps (session, config key) to the user's original value and the values requested by running jobs.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[int]]] = {}


def estimate_shuffle_partitions(spark: SparkSession, *inputs: DataFrame) -> int:
    """Estimate the shuffle partition count from input file sizes, never below the session setting."""
    input_bytes = total_bytes(
        spark, {path for df in inputs for path in df.inputFiles()}
    )
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        math.ceil(input_bytes / TASK_BYTES),
    )


@contextmanager
def small_shuffles(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least ``tasks`` shuffle partitions and let AQE coalesce only small ones."""
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with _override_setting(
        spark, _SHUFFLE_PARTITIONS_KEY, tasks, max
    ), _override_setting(spark, advisory_size_key, 2 * TASK_BYTES, min):
        yield


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each scan task to about ``TASK_BYTES``, or one row group if larger."""
    with (
        _override_setting(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES, min),
        _override_setting(
            spark, "spark.sql.files.openCostInBytes", TASK_BYTES // 32, min
        ),
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Limit both scan and shuffle partition sizes, for aggregations on nearly unique keys."""
    with small_scans(spark), small_shuffles(
        spark, estimate_shuffle_partitions(spark, *inputs)
    ):
        yield


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete an action's shuffle files as soon as the action completes.

    Intended for pipelines in which every step writes its result, so no shuffle is reused.
    """
    with _override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True, max
    ):
        yield


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int, stricter
) -> Iterator[None]:
    """Temporarily set a Spark config to the stricter of its current value and ``value``.

    When overrides overlap, the last one to exit restores the original value.
    """
    with _lock:
        value = stricter(value, _parse_size(spark.conf.get(name)))
        original, requested_values = _active_overrides.setdefault(
            (spark, name), (spark.conf.get(name, None), [])
        )
        requested_values.append(value)
        spark.conf.set(name, stricter(requested_values))
    try:
        yield
    finally:
        with _lock:
            requested_values.remove(value)
            if not requested_values:
                del _active_overrides[spark, name]
            if requested_values or original is not None:
                spark.conf.set(name, stricter(requested_values, default=original))
            else:
                spark.conf.unset(name)


def _parse_size(setting: str) -> int:
    if setting.lower() in ("true", "false"):
        return setting.lower() == "true"
    digits, unit = re.match(r"\s*(\d+)([kmgtp]?)", setting.lower()).groups()
    return int(digits) * 1024 ** " kmgtp".index(unit)
