"""Small file-system helpers for the Spark driver, resolving paths as Spark itself does."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop_path(path: str, spark: SparkSession | None = None):
    """The path and its Hadoop file system: any scheme the session knows, or its default file system."""
    spark = spark or SparkSession.active()
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def qualified_path(path: str, spark: SparkSession | None = None) -> str:
    """The path with its scheme, as Spark resolves it, for code that runs outside Spark's readers and writers."""
    filesystem, target = _hadoop_path(path, spark)
    return filesystem.makeQualified(target).toString()


def remove_own_folder(path: str) -> None:
    """Deletes a folder this job created earlier in the same run (staging data)."""
    filesystem, target = _hadoop_path(path)
    filesystem.delete(target, True)


def any_path_matches(pattern: str) -> bool:
    """Whether a path matches a glob."""
    filesystem, target = _hadoop_path(pattern)
    return bool(filesystem.globStatus(target))


def path_exists(path: str) -> bool:
    filesystem, target = _hadoop_path(path)
    return filesystem.exists(target)


def write_text(path: str, text: str) -> None:
    """Writes a small text file, replacing its content."""
    filesystem, target = _hadoop_path(path)
    stream = filesystem.create(target, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(path: str) -> str:
    """The content of a small text file; empty when there is none."""
    filesystem, target = _hadoop_path(path)
    if not filesystem.exists(target):
        return ""
    size = filesystem.getFileStatus(target).getLen()
    stream = filesystem.open(target)
    content = bytes(stream.readNBytes(int(size)))
    stream.close()
    return content.decode()
