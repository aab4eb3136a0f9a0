"""Spark session setup and cluster utilities shared by all jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilemill.sources.locations import Location

# Jobs read cached data only a few times, so compressing it costs more than it saves.
CACHE_COMPRESSION = "spark.sql.inMemoryColumnarStorage.compressed"

SESSION_DEFAULTS = {
    CACHE_COMPRESSION: "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column costs several JVM calls, repeated in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARQUET_CODEC = "spark.sql.parquet.compression.codec"

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20

# Parsing this much compressed JSON outweighs the task startup overhead.
PARSE_TASK_BYTES = 256 << 10

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_broadcasts: WeakKeyDictionary[object, dict[str, Broadcast]] = WeakKeyDictionary()
_temp_table_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived_tables", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run in any caller-provided session."""
    builder = SparkSession.builder.appName("profilemill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_default_codec(spark: SparkSession, codec: str) -> SparkSession:
    """Return a new session that writes Parquet with `codec`, or `spark` itself if it already has a codec configured.

    `spark` is not modified. The new session inherits its settings, tables and cache, but has its own temporary views.
    """
    settings = spark.conf.getAll
    if _PARQUET_CODEC in settings:
        return spark
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        # Application-level settings cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(_PARQUET_CODEC, codec)
    return session


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks in a stage running at full parallelism on this cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables, before column pruning, without triggering a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_small_input(
    rows: DataFrame, min_task_bytes: int = 1, size_bytes: int | None = None
) -> DataFrame:
    """Repartition an input that is too small for its scan to use half of the cores.

    Each task gets at least `min_task_bytes`. Large inputs are returned unchanged, without a shuffle, as are
    streaming inputs when `size_bytes` is not given.
    """
    if size_bytes is None:
        size_bytes = 0 if rows.isStreaming else estimate_size_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // min_task_bytes
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions >= 2 * (1 + size_bytes // _MIN_SPLIT_BYTES)
        else rows
    )


def choose_partition_count(rows: DataFrame) -> int:
    """Return a partition count for `rows`: at least one per core, scaling with size up to `task_count`."""
    spark = rows.sparkSession
    size_based_count = min(
        estimate_size_bytes(rows) // _MIN_SPLIT_BYTES, task_count(spark)
    )
    return max(spark.sparkContext.defaultParallelism, size_based_count)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def make_unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Prefix `candidate` with underscores until no column name in `rows` starts with it."""
    while any(name.lower().startswith(candidate) for name in rows.columns):
        candidate = f"_{candidate}"
    return candidate


def create_work_folder(spark: SparkSession) -> Location:
    """A new folder under `spark.checkpoint.dir`, which is removed when the application ends."""
    folder = Location(spark, _get_shared_folder(spark)) / f"profilemill-{uuid4().hex}"
    folder.create(temporary=True)
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    # Tasks share the driver's temporary folder only in local mode.
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(rows: DataFrame, into: Location | None = None) -> DataFrame:
    """Write `rows` to a Parquet table on shared storage and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    The table is temporary by default. To keep it, pass a new folder as `into`.
    """
    if into is None:
        work_dir = create_work_folder(rows.sparkSession)
        if (temp_dirs := _temp_table_locations.get()) is not None:
            temp_dirs.append(work_dir)
        into = work_dir / "rows"
    into.write_table(rows)
    return into.read_table(rows.schema)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the temporary tables `materialize` created in the block, so streams do not accumulate them."""
    temp_dirs: list[Location] = []
    token = _temp_table_locations.set(temp_dirs)
    try:
        yield
    finally:
        _temp_table_locations.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first shipping this package to the executors so that `func` can use it."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even if its class was defined in a script or notebook."""

    def __init__(self, value: object):
        self._content = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._content,)


def get_or_create_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an immutable object of bounded size, reusing the broadcast for the object's lifetime."""
    sc = spark.sparkContext
    with _ship_lock:
        broadcasts_by_app = _broadcasts.setdefault(value, {})
        if sc.applicationId not in broadcasts_by_app:
            broadcasts_by_app[sc.applicationId] = sc.broadcast(_PickleByValue(value))
        return broadcasts_by_app[sc.applicationId]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it was loaded from a --py-files archive that Spark already distributes.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = (
            create_work_folder(spark) / f"{package_dir.name}-{uuid4().hex}.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri)
        _shipped_app_ids.add(app_id)
