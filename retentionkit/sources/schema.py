"""Schemas of the raw telemetry tables, and a check that runs before any work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("first_login_date", T.TimestampNTZType()),
        T.StructField("is_paying_user_flag", T.BooleanType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("device_tier", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start_ts", T.TimestampNTZType()),
        T.StructField("session_end_ts", T.TimestampNTZType()),
        T.StructField("session_duration_sec", T.LongType()),
        T.StructField("end_reason", T.StringType()),
        T.StructField("crash_count", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("attempt_ts", T.TimestampNTZType()),
        T.StructField("chapter_id", T.IntegerType()),
        T.StructField("level_id", T.IntegerType()),
        T.StructField("attempt_result", T.StringType()),
        T.StructField("revive_count", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SESSION_CLIENTS = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("client_build", T.LongType())])

ATTEMPT_SESSIONS = T.StructType([T.StructField("attempt_id", T.LongType()), T.StructField("session_id", T.LongType())])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_accounts": ACCOUNTS,
    "dim_users": USERS,
    "fact_user_sessions": SESSIONS,
    "fact_stage_attempts": ATTEMPTS,
    "fact_session_clients": SESSION_CLIENTS,
    "fact_attempt_sessions": ATTEMPT_SESSIONS,
}

SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
ATTEMPT_COLUMNS = [f.name for f in ATTEMPTS.fields]


class SchemaMismatch(ValueError):
    """A required column is missing or has another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail unless ``df`` has every expected column with its expected type.

    Extra columns are allowed and dropped; the result has the expected column
    order.  Only the schema is inspected, so no Spark job runs.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
