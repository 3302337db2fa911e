"""Business rules shared across reports: statuses, score bands and risk levels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum review score for each performance band.
HIGH_SCORE = 8
AVERAGE_SCORE = 5

# Minimum attrition score for each risk level.
CRITICAL_RISK = 75
HIGH_RISK = 50
MEDIUM_RISK = 25

PERFORMANCE_BANDS = (
    (HIGH_SCORE, "High Performer"),
    (AVERAGE_SCORE, "Average Performer"),
)
URGENT_RISK_BANDS = ((CRITICAL_RISK, "Critical Risk"), (HIGH_RISK, "High Risk"))
RISK_BANDS = (*URGENT_RISK_BANDS, (MEDIUM_RISK, "Medium Risk"))


def band(score_col: str, bands: Sequence[tuple[int, str]], default: str) -> str:
    """Build SQL that labels a score by the first threshold it meets. Null scores get ``default``."""
    when_clauses = " ".join(
        f"WHEN {score_col} >= {threshold} THEN '{label}'" for threshold, label in bands
    )
    return f"CASE {when_clauses} ELSE '{default}' END"


PERFORMANCE_CATEGORY = band("performance_score", PERFORMANCE_BANDS, "Low Performer")
RISK_LEVEL = band("attrition_score", RISK_BANDS, "Low Risk")


def performance_category() -> Column:
    return F.expr(PERFORMANCE_CATEGORY)


def risk_level() -> Column:
    return F.expr(RISK_LEVEL)


def watchlist_risk_level() -> Column:
    """Return the risk level for the materialized report, where any alert is at least medium risk."""
    return F.expr(band("attrition_score", URGENT_RISK_BANDS, "Medium Risk"))


def is_high_score() -> Column:
    return F.col("performance_score") >= HIGH_SCORE


def is_low_score() -> Column:
    return F.col("performance_score") < AVERAGE_SCORE


def is_active() -> Column:
    return F.col("employee_status") == "ACTIVE"


def is_open() -> Column:
    return F.col("alert_status") == "OPEN"


def is_present() -> Column:
    return F.col("attendance_status") == "PRESENT"


def is_absent() -> Column:
    return F.col("attendance_status") == "ABSENT"


def is_half_day() -> Column:
    return F.col("attendance_status") == "HALF_DAY"
