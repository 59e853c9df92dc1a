"""retentionkit: cohort retention and churn diagnostics for game telemetry on Spark.

The library turns four raw telemetry tables (accounts, device users, session
fragments and stage attempts) into retention, churn, progression, crash and
engagement reports.  Every operator is a lazy DataFrame -> DataFrame transform
built from Spark SQL expressions, so Catalyst plans, prunes and pushes down the
whole job.
"""

from retentionkit.config import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
