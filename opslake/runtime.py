"""Shared scratch space, reliable checkpoints and concurrent submission of independent Spark actions."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from opslake.session import settings
from opslake.storage import Storage

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 10
SMALL_TASK_ROWS = 500_000
SMALL_TASK_BYTES = 8 * 2**20

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_checkpoint_setup_lock = threading.Lock()
_task_sizing_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, sharing its local disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors; only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="opslake-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_unique_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/opslake/{label}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new directory path that is deleted when the innermost ``scratch_scope``, if any, exits."""
    scratch_dir = new_unique_dir(spark, label)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(Storage(spark).remove, scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories and staged tables on exit. Results must no longer depend on them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is squared at every step of an iterative join.
    """
    staging_dir = new_scratch_dir(rows.sparkSession, "stage")
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def stage_in_small_tasks(rows: DataFrame, input_row_count: int) -> DataFrame:
    """``stage`` an aggregation of ``input_row_count`` rows on a nearly unique key, keeping task size bounded.

    Each task holds an entry for every row. By default, Spark sizes tasks by compressed shuffle bytes, which greatly
    underestimates memory use for short keys, and caps the task count at the session's number of shuffle partitions.
    """
    spark = rows.sparkSession
    with _task_sizing_lock:
        configured_partitions = spark.conf.get(
            _INITIAL_PARTITIONS_SETTING, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        overrides = {
            _INITIAL_PARTITIONS_SETTING: str(
                max(
                    int(configured_partitions),
                    math.ceil(input_row_count / SMALL_TASK_ROWS),
                )
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SMALL_TASK_BYTES),
        }
        with settings(spark, overrides):
            return stage(rows)


def keeps_only_result(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to stage its result and then delete its intermediate staged tables."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(stage, compute(*args, **kwargs))

    return wrapper


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.observe(observation, *metrics), observation


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    rows, observation = observe_metrics(rows, row_count="count(*)")
    return materialize(rows), observation.get["row_count"]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not queue behind large ones.

    Results are returned in input order. A failure is raised only after the other actions have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, actions, lambda action: action())
