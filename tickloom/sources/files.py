"""Hadoop FileSystem utilities and helpers for the shared working directory."""

import atexit
import json
import shutil
import tempfile
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tickloom.session import is_local_mode


def join(folder: str, *names: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves to the same location in any process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def move_into(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, or merge it into an existing one without overwriting. No-op if `path` is missing."""
    fs, destination = _resolve_hadoop_path(spark, new_path)
    if not exists(spark, path):
        return
    if not fs.exists(destination):
        fs.mkdirs(destination.getParent())
        rename(spark, path, new_path)
    elif not fs.isFile(destination):
        for name in list_dir(spark, path):
            move_into(spark, join(path, name), join(new_path, name))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, json.dumps(value, indent=2, ensure_ascii=False))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The working folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Where that is unset, a session on one machine gets a temporary folder that lasts as long as the
    process. A cluster has no safe default.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared working directory."""
    return join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
