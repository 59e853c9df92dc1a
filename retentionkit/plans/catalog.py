"""The query catalogue: run the analyses by key with one settings object and write them.

``run_query_catalog`` first writes the curated session and attempt tables
(once per version of the input), so every analysis reads compact, de-duplicated
Parquet instead of re-deriving current versions; that also cuts the lineage,
so losing an executor never recomputes the raw de-duplication.  The attempts
of churners, which four analyses need, are summed up once a run.  Each result
is written to a folder named for its key, analysis, settings and input files,
so a changed input or setting never finds an old result.  A folder whose write
completed (Spark's ``_SUCCESS`` marker) is skipped on restart, and an
interrupted one is rewritten.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.plans import analyses as an
from retentionkit.sources.curated import CuratedTables
from retentionkit.sources.tables import table_path
from retentionkit.spark import input_fingerprint, path_exists

DEFAULT_CATALOG: list[tuple[str, str]] = [
    ("query_confirmed", "cohort_retention"),
    ("query_q1", "crash_rate_by_cohort_tier"),
    ("query_q2", "retention_by_campaign"),
    ("query_q3_1", "churn_day_distribution"),
    ("query_q3_2", "pre_churn_session_frequency"),
    ("query_q4_1", "drop_off_by_chapter"),
    ("query_q4_2", "level_win_rates"),
    ("query_q4_3", "gate_attempt_distribution"),
    ("query_q5_1", "retention_by_payer"),
    ("query_q5_2", "revive_usage_by_payer"),
    ("query_q5_3", "engagement_by_outcome"),
]


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def result_path(spark: SparkSession, tables_dir: str, out_dir: str, key: str, analysis: str, cfg: Settings = DEFAULT) -> str:
    """Folder of one result: it changes with the input files, the settings and the analysis. Any text can be a key."""
    settings = hashlib.sha1(repr(cfg).encode()).hexdigest()[:12]
    return os.path.join(out_dir, _input_version(spark, tables_dir), "query-" + quote(key, safe=""), f"{analysis}-{settings}")


def _input_version(spark: SparkSession, tables_dir: str) -> str:
    names = ("dim_accounts", "dim_users", "fact_user_sessions", "fact_stage_attempts")
    return "input-" + input_fingerprint(spark, [table_path(spark, tables_dir, n) for n in names])


def run_query_catalog(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    cfg: Settings = DEFAULT,
    catalog: Iterable[tuple[str, str]] = DEFAULT_CATALOG,
) -> DataFrame:
    """Run every catalogue entry, write each result, and return ``(query_key, row_count)``.

    A key named twice keeps its later analysis.  Row counts are read back from
    the written results, so they describe exactly what was stored.
    """
    entries = dict(catalog)
    curated = CuratedTables(spark, tables_dir, os.path.join(out_dir, "_curated"))
    tables = an.KeptLevels(curated, os.path.join(out_dir, "_kept", "run-" + uuid.uuid4().hex[:12]))
    paths = {key: result_path(spark, tables_dir, out_dir, key, analysis, cfg) for key, analysis in entries.items()}
    cfg = an.chapter_from_bottleneck(tables, cfg)
    counts = []
    for key, analysis in entries.items():
        path = paths[key]
        if not _complete(spark, path):
            an.ANALYSES[analysis](tables, cfg).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).groupBy().count().select(F.lit(key).alias("query_key"), F.col("count").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)

