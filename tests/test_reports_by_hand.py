"""Tests for the eight standard reports against hand-computed rows. Employee data is synthetic."""

from datetime import date
from decimal import Decimal as D

import pytest

from crewmart.jobs import marts
from tests.support import assert_same_rows, write_tables

TABLES = {
    "department": [(1, "Sales", "Pune"), (2, "Legal", "Oslo"), (3, "Empty", "Rome")],
    "employee": [
        (
            1,
            "Ana",
            None,
            "Sales",
            "Lead",
            "ACTIVE",
            900,
            None,
            '{"skills": ["SQL", "SQL", "Go"]}',
        ),
        (2, "Bo", None, "Sales", "Clerk", "INACTIVE", 500, None, '{"skills": []}'),
        (3, "Cy", None, "Legal", "Lead", "ACTIVE", 700),
        (4, "Di", None, "sales", "Temp", "ACTIVE", 100, None, '{"Skills": ["Tea"]}'),
    ],
    "performance_review": [
        (1, 1, "Q1-2025", "8.0", "good"),
        (2, 1, "Q2-2025", "4.9"),
        (3, 2, "Q1-2025", "5.0"),
        (4, 3, "Q1-2025", None),
        (5, 4, "Q1-2025", "5.0"),
        (6, 99, "Q1-2025", "9.0"),
    ],
    "attendance": [
        (1, 1, "2025-01-02", "PRESENT", "8.00"),
        (2, 1, "2025-01-03", "HALF_DAY", "4.50"),
        (3, 1, "2025-01-31", "LEAVE", None),
        (4, 2, "2025-02-01", "ABSENT", "0.00"),
    ],
    "attrition_alert": [
        (2, 1, "75.00", "pay", "OPEN"),
        (1, 1, "75.00", "hours", "RESOLVED"),
        (3, 2, "50.00", None, "OPEN"),
        (4, 2, "25.00", None, "RESOLVED"),
        (5, 4, "24.99", None, "OPEN"),
    ],
}

EXPECTED = {
    "employee_profile": [
        (1, "Ana", "Lead", 900, "Sales", "Pune", 75, "RESOLVED"),
        (2, "Bo", "Clerk", 500, "Sales", "Pune", 50, "OPEN"),
        (3, "Cy", "Lead", 700, "Legal", "Oslo", None, None),
    ],
    # Sales: average score = (3 * 12.9 + 5) / 7; average working hours = (2 * 12.5 + 0) / 5.
    "department_kpi": [
        ("Sales", 2, D("6.2"), 5),
        ("Legal", 1, None, None),
        ("Empty", 0, None, None),
    ],
    "employee_skills": [(1, "Ana", "SQL"), (1, "Ana", "SQL"), (1, "Ana", "Go")],
    "employee_performance": [
        (1, "Ana", "Lead", "Sales", "Q1-2025", 8, "good", "High Performer"),
        (1, "Ana", "Lead", "Sales", "Q2-2025", D("4.9"), None, "Low Performer"),
        (3, "Cy", "Lead", "Legal", "Q1-2025", None, None, "Low Performer"),
        (4, "Di", "Temp", "sales", "Q1-2025", 5, None, "Average Performer"),
    ],
    "attendance_trends": [
        (1, "Ana", "Sales", date(2025, 1, 1), 1, 0, 1, D("6.3"), D("33.3")),
        (2, "Bo", "Sales", date(2025, 2, 1), 0, 1, 0, 0, 0),
    ],
    "attrition_analysis": [
        (1, "Ana", "Lead", "Sales", 75, "pay", "OPEN", "Critical Risk"),
        (1, "Ana", "Lead", "Sales", 75, "hours", "RESOLVED", "Critical Risk"),
        (2, "Bo", "Clerk", "Sales", 50, None, "OPEN", "High Risk"),
        (2, "Bo", "Clerk", "Sales", 25, None, "RESOLVED", "Medium Risk"),
        (4, "Di", "Temp", "sales", D("24.99"), None, "OPEN", "Low Risk"),
    ],
    "dept_performance": [
        ("Sales", 2, D("5.97"), 1, 1),
        ("Legal", 1, None, 0, 0),
        ("Empty", 0, None, 0, 0),
    ],
    "attrition_risk": [
        (1, "Ana", "Sales", 75, "pay", "Critical Risk"),
        (1, "Ana", "Sales", 75, "hours", "Critical Risk"),
        (2, "Bo", "Sales", 50, None, "High Risk"),
        (2, "Bo", "Sales", 25, None, "Medium Risk"),
        (4, "Di", "sales", D("24.99"), None, "Medium Risk"),
    ],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, report):
    result_df = getattr(marts, report)(spark, write_tables(tmp_path, **TABLES))
    assert_same_rows(result_df.collect(), EXPECTED[report])
