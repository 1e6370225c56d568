"""Writing tables and exports.

Tables are written as Parquet into folders the job owns; a write never
targets the folder it reads from. Exports are Snappy Parquet in key order
and headed CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, path: str, mode: str = "overwrite", sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet (full refresh by default, or ``mode='append'``)."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode(mode).option("compression", "snappy").parquet(path)
    return path


def complete_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, or only the rows that an earlier, stopped write of the same rows left out."""
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    if path_exists(spark, path):
        df = df.exceptAll(spark.read.schema(df.schema).parquet(path))
    save_table(df, path, mode="append")


def export_sorted_parquet(df: DataFrame, path: str, keys: list[str]) -> str:
    """Snappy Parquet ordered by ``keys``: range-partitioned, each file sorted, files in key order."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").option(
        "compression", "snappy"
    ).parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Headed CSV, written in parallel (one part file per partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def require_same_count(read: DataFrame, written: DataFrame, what: str) -> None:
    """Fail when a written table does not hold exactly the rows that were read."""
    a, b = read.count(), written.count()
    if a != b:
        raise ValueError(f"{what}: read {a} rows but wrote {b}")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()] if fs.exists(hadoop_path) else []


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create an empty file as the last step of a job that writes several tables."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path).close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of every file under ``paths`` (identifies an input version)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
