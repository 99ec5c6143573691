"""Folder listing, sizing and renaming on the cluster's file system (HDFS, object stores, local).

These go through Hadoop's FileSystem API from the Spark driver and touch metadata
only; no table data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_subdirs(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of ``root`` named ``prefix*`` that hold a ``_SUCCESS`` marker."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return out


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files in a table folder (hidden and marker files skipped)."""
    fs, hpath, _ = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        name = st.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc, jvm = _fs(spark, src)
    if not fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def publish_folder(spark: SparkSession, src_dir: str, dst_dir: str) -> None:
    """Move a whole folder to ``dst_dir`` with one rename; missing parents are made first."""
    fs, hdst, _ = _fs(spark, dst_dir)
    fs.mkdirs(hdst.getParent())
    rename(spark, src_dir, dst_dir)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging folder)."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)
