"""Scratch space on shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from hourbook.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_scratch_folders: dict[tuple[str, str], ScratchFolder] = {}
_applications_with_library: set[str] = set()
_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourbook-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, output: str | None) -> str:
    """Return the job's output directory: ``output`` if set, or a unique path for an ad hoc run."""
    if output is None:
        return f"{_package_folder(spark)}/output-{uuid4().hex}"
    return str(output).rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the scope or application ends."""
    return (_scoped_scratch.get() or _get_application_scratch(spark)).path_of(
        uuid4().hex
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table on shared storage and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table has size
    statistics, so downstream joins are planned on actual sizes rather than compounded estimates.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this scope on exit, so long-running jobs do not fill the disk."""
    scratch = ScratchFolder(spark, _package_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors, regardless of its location on the driver."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch = _get_application_scratch(spark)
    archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
    scratch.create_file(archive_name, zip_buffer.getvalue())
    sc.addPyFile(scratch.path_of(archive_name))
    _applications_with_library.add(sc.applicationId)


def _get_application_scratch(spark: SparkSession) -> ScratchFolder:
    cache_key = (spark.sparkContext.applicationId, _package_folder(spark))
    if cache_key not in _application_scratch_folders:
        _application_scratch_folders[cache_key] = ScratchFolder(
            spark, _package_folder(spark)
        )
    return _application_scratch_folders[cache_key]


def _package_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/hourbook"
