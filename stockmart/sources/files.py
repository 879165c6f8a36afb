"""Hadoop FileSystem operations missing from the DataFrame API, for any storage Spark supports."""

import re

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    # Resolve the fully qualified name in one call to avoid a classpath search for each segment.
    return getattr(spark._jvm, name)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` objects for ``path``."""
    jvm_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    jvm_path, fs = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path, fs = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_directory(spark: SparkSession, path: str) -> None:
    jvm_path, fs = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    jvm_path, fs = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def glob_suffixes(spark: SparkSession, prefix: str, pattern: str) -> list[str]:
    """List paths matching a literal ``prefix`` plus a glob ``pattern``, with the prefix removed."""
    glob_path, fs = hadoop_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", prefix) + pattern
    )
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob_path)
    )
    # Concatenate in the JVM to avoid a Py4J round trip per path.
    joined_paths = _get_jvm_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return f",{joined_paths}".split(f",{qualify_path(spark, prefix)}")[1:]
