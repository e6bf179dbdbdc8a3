"""Table writers: day-partitioned appends, partition replacement and keyed upserts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from orchard.session import output_path


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | str,
                      mode: str = "overwrite", replace_present_partitions: bool = True) -> None:
    """Write ``df`` as a Parquet table partitioned by ``partition_by``.

    With ``replace_present_partitions`` an overwrite replaces only the partitions that
    occur in ``df`` (dynamic partition overwrite), so rerunning one day rewrites only that
    day. Rows are clustered by the partition columns first, so each task writes few files;
    adaptive execution splits large partitions among tasks.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = df.hint("rebalance", *map(F.col, cols)).write.mode(mode).partitionBy(*cols)
    if replace_present_partitions and mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, partition_by: str, bucket_by: str, buckets: int = 64) -> None:
    """Create ``table`` at ``path``, partitioned and bucketed, so that joins on ``bucket_by`` need no shuffle.

    Rows are dealt to tasks by bucket, and each task has few files open at a time.
    """
    (df.repartition(buckets, bucket_by).write.mode("errorifexists").partitionBy(partition_by)
     .bucketBy(buckets, bucket_by).sortBy(bucket_by).option("path", path).saveAsTable(table))


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write a model's table to the output folder and return it as read from there."""
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Plain Parquet write of a result table."""
    df.write.mode(mode).parquet(path)


def upsert(batch: DataFrame, keys: list[str], root: str, batch_id: int) -> None:
    """Replace the rows of the ``keys`` present in ``batch`` in the table under ``root``.

    Each batch writes a folder with its own rows. It takes in the folders before it that
    span no more batches than it does by then, so a table of n batches has about log n
    folders and a row is written about log n times, not once per batch. A folder counts once
    Spark has marked it complete; a crash leaves the earlier ones in force, and a batch that
    comes again after its folder is complete changes nothing. Folders that were taken in stay
    until their owner deletes them, as readers may still use them.
    """
    spark = batch.sparkSession
    current = upserted_folders(spark, root)
    if current and current[0][1] >= batch_id:
        return
    first, taken = batch_id, []
    for start, end, path in current:
        if end - start > batch_id - first:
            break
        first, taken = start, [*taken, spark.read.parquet(path)]
    name = f"v={first:012d}-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    newest_rows([batch, *taken], keys).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}")


def read_upserted(spark, root: str, keys: list[str], among: DataFrame | None = None) -> DataFrame:
    """The table that ``upsert`` keeps under ``root``; with ``among``, only rows that match its columns."""
    tables = [spark.read.parquet(path) for _, _, path in upserted_folders(spark, root)]
    if among is not None:
        tables = [table.join(among, among.columns, "left_semi") for table in tables]
    return newest_rows(tables, keys)


def newest_rows(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """Rows of all ``tables``, newest first, without those whose keys a newer table has."""
    if len(tables) == 1:
        return tables[0]
    rows = reduce(DataFrame.unionByName, (table.withColumn("_age", F.lit(age)) for age, table in enumerate(tables)))
    return (rows.withColumn("_newest", F.min("_age").over(Window.partitionBy(*keys)))
            .where("_age = _newest").drop("_age", "_newest"))


def upserted_folders(spark, root: str) -> list[tuple[int, int, str]]:
    """First batch, last batch and path of the folders that make up the table, newest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = []
    for name in (status.getPath().getName() for status in fs.listStatus(folder)):
        path = f"{root.rstrip('/')}/{name}"
        if name.startswith("v=") and fs.exists(hadoop.Path(f"{path}/_SUCCESS")):
            start, end, _ = name.removeprefix("v=").split("-")
            found.append((int(start), int(end), path))
    current = []
    for start, end, path in sorted(found, key=lambda f: (-f[1], f[0])):
        if not current or end < current[-1][0]:
            current.append((start, end, path))
    return current


def export_jdbc(df: DataFrame, url: str, table: str, max_connections: int = 8,
                properties: dict | None = None) -> None:
    """Replace the content of a relational table with ``df`` over at most ``max_connections``.

    The rows are first written to ``<table>_staging`` (each task holds one connection, and
    ``coalesce`` caps the number of tasks); the staging table then replaces the target in
    one transaction on a single connection, so readers never see a half-written table.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (df.coalesce(max_connections).write.mode("overwrite").option("numPartitions", max_connections)
     .jdbc(url, staging, properties=props))
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        st.executeUpdate(f"DELETE FROM {table}")
        st.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
