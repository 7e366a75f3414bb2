"""Writing an intermediate table once and reading it back.

A staged table cuts lineage (a lost executor recomputes from the stored
files, not from the raw log) and keeps later plans small. Tables are
Parquet, so reads of a staged table still prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def stage(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name`` (replacing an earlier write of this
    run) and return the stored table; with no folder, return ``df``."""
    if folder is None:
        return df
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_file(spark, path: str) -> str:
    """Name of one data file at ``path``, which is a file or a folder of
    files; empty if there is none. Lists no further than that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(hpath)
    while found.hasNext():
        name = found.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return ""


def write_marker(spark, path: str) -> None:
    """Create an empty marker file at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def list_folders(spark, path: str) -> list[str]:
    """Names of the sub-folders of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def create_text(spark, path: str, text: str) -> None:
    """Write ``text`` to a new file; fails if ``path`` exists."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    file = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False)
    file.write(bytearray(text.encode()))
    file.close()


def read_texts(spark, folder: str) -> list[str]:
    """The contents of the small text files in ``folder``, in order of their
    names; none if there is no such folder."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    texts = []
    for path in sorted((st.getPath() for st in fs.listStatus(hpath) if st.isFile()), key=lambda p: p.getName()):
        file = fs.open(path)
        texts.append(bytes(file.readAllBytes()).decode())
        file.close()
    return texts
