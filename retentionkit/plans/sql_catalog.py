"""Named SQL statements of the user's own, run against tables found by name in a namespace."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.sources.tables import table_path

ATTACHED = "retentionkit.attached"


def attach_tables(spark: SparkSession, tables_dir: str, names: Iterable[str], namespace: str = "core") -> None:
    """Register Parquet tables under ``tables_dir`` by name in ``namespace``; their files stay as they are.

    A name attached before moves to the new folder.  A table of that name
    from elsewhere is never replaced: that is an error.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    for name in names:
        table = f"`{namespace}`.`{name}`"
        if spark.catalog.tableExists(table):
            if ATTACHED not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
                raise ValueError(f"{table} exists and was not attached from a folder")
            spark.sql(f"DROP TABLE {table}")  # an external table: only its entry goes
        location = table_path(spark, tables_dir, name).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} USING parquet OPTIONS (path '{location}') TBLPROPERTIES ('{ATTACHED}' = 'true')")


def run_sql_catalog(spark: SparkSession, statements: Iterable[tuple[str, str]], out_dir: str, namespace: str = "core") -> DataFrame:
    """Run every ``(query_key, sql_query)``, write its result and return ``(query_key, row_count)``.

    A key named twice keeps its last statement.  Results go to
    :func:`result_folder` of their key.  An unqualified table name means
    ``namespace``, whatever views the caller has.  Each statement stands as a
    subquery, so anything but a query is a parse error, and all are analysed
    before the first is run.
    """
    session = spark.newSession()
    session.catalog.setCurrentDatabase(namespace)
    results = {key: session.sql("SELECT * FROM (\n" + sql.strip().rstrip(";") + "\n)") for key, sql in dict(statements).items()}
    counts = [spark.createDataFrame([], "query_key string, row_count bigint")]
    for key, result in results.items():
        result.write.parquet(result_folder(out_dir, key))
        written = spark.read.schema(result.schema).parquet(result_folder(out_dir, key))
        counts.append(written.agg(F.lit(key).alias("query_key"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def result_folder(out_dir: str, key: str) -> str:
    """Folder of one statement's result; any text can be a key."""
    return os.path.join(out_dir, "query-" + quote(key, safe=""))
