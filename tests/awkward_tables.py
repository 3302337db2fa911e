"""A small edge-case dataset with many nulls, duplicates, ties and malformed strings.

All names, addresses and files are synthetic, and many are deliberately corrupted.
"""

import datetime
import random

BIG_ID = 6_000_000_000

DEPARTMENTS = [
    "Sales",
    "Sales ",
    "sales",
    "Café",
    "Cafe\u0301",
    "Stores",
    "Unknown",
    None,
]
EMPLOYEE_IDS = [-3, *range(1, 40), BIG_ID]
DOCUMENTS = [
    None,
    "",
    "null",
    "[1, 2]",
    '"text"',
    '{"skills": ["cut',
    '{"skills": ["Welding"]} and more',
    "{'skills': ['Welding']}",
    "{}",
    '{"skills": [], "certifications": null, "yearsExperience": "several"}',
    '{"skills": "Welding", "yearsExperience": true, "": 1}',
    '{"Skills": ["Welding"], "yearsExperience": -2.5, "a.b\\u00e9": {"c": 1}}',
    '{"skills": ["Welding", "Welding", " welding", null, 7, true], "yearsExperience": "4.5"}',
    '{"skills": ["a\\"b\\n", "null", ["x", 1], {"k": "é"}]}',
    '{"yearsExperience": 9223372036854775808}',
    ' {"skills": ["Sorting", "7"],\n "certifications": ["Card"], "yearsExperience": " 3"}\n',
]

# Valid and invalid values for each CSV column type.
VALID_CELLS = {
    "id": ["1", "2", "+3", "007", ' "12" ', "41", "42", "500", "9223372036854775807"],
    "text": [
        "Sales",
        "Stores",
        ' "Sales " ',
        '"a, ""b"""',
        "𠮷" * 20,
        "Null",
        '" "',
        '""',
        "N/A",
    ],
    "number": ["7", "8.05", "-0.125", "+4.994", '"99.94"', " 5.0 ", "", "null"],
    "day first": ["3-2-2020", "29-02-2024", "10-10-1582", "NULL"],
    "year first": ["2025-1-2", "2025-01-07", "2025-04-30", '"N/A"'],
}
INVALID_CELLS = {
    "id": ["", "NULL", "x1", "1 2", "--1", "٣", "9223372036854775808"],
    "text": ["é" * 21, "y" * 256],
    "number": ["99.995", "999.995", "99999999.995", "7:30", "NaN", '"1,5"'],
    "day first": ["29-02-2023", "2020-02-03", "3-2-20", "003-2-2020"],
    "year first": ["2025-02-30", "2025/01/02", "2025", "2025-01-02 08:00"],
}
CSV_COLUMN_TYPES = {
    "departments": ["id", "text", "text", "text"],
    "employees": ["id", "text", "text", "text", "text", "text", "number", "day first"],
    "attendance": ["id", "id", "year first", "text", "number"],
    "performance_review": ["id", "id", "text", "number", "text"],
    "attrition_alert": ["id", "id", "number", "text", "text"],
}
JSON_FILES = [
    "",
    "[]",
    "null",
    '{"export": "failed"}',
    '[{"employeeId": 5, "": 1, "a.b c": {"A": 1, "a": [2.50]}, "skills": ["\\ud83d\\ude00"]}]',
    '[{"employeeId": 1, "reviewId": 1}, {"employeeId": 2',
    '[{"employeeId": 1, "reviewId": 1}][{"employeeId": 2}]',
    '[7, null, "{}", [{"employeeId": 3}], {"employeeId": 1, "skills": ["A"], "reviewId": "x"},\r\n'
    ' {"employeeId": "1.4", "employeeName": "NULL", "skills": ["B", null], "remoteEligible": 1}]',
    '[{"employeeId": 1.5, "employeeName": 5, "yearsExperience": 2.50, "remoteEligible": false},'
    ' {"employeeId": null}, {"EmployeeId": 4}, {"employeeId": 999, "remoteEligible": "true"}, {}]',
    '[{"reviewId": 5, "employeeId": "7", "reviewPeriod": "N/A", "performanceScore": 7.25},'
    ' {"reviewId": "6", "employeeId": "null", "performanceScore": "8", "feedback": {"a": [1]}},'
    ' {"reviewId": 7, "performanceScore": ""}, {"reviewId": 8, "performanceScore": 99.95},'
    ' {"reviewId": 9, "reviewPeriod": "much too long to be a period"}, {"reviewId": true},'
    ' {"reviewId": 10, "employeeId": 12, "reviewPeriod": " ", "feedback": ""}]',
]

START = datetime.datetime(2025, 4, 7, 20)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_employee_id():
        return choice(
            [
                1,
                1,
                None,
                41,
                42,
                choice(EMPLOYEE_IDS),
                choice(EMPLOYEE_IDS),
                choice(range(12)),
            ]
        )

    def make_employee(ids):
        email = f"{choice('Pp')}{choice(range(40))}@x.example "
        return (
            choice(ids),
            choice(["Ana", "Zoë", "\uffee", "𠮷", None]),
            choice([None, "", " ", "É@x.example", "é@x.example"] + [email] * 9),
            choice(DEPARTMENTS),
            choice(["Clerk", "Clerk", "Fitter", None]),
            choice(
                ["ACTIVE"] * 5 + ["INACTIVE", "INACTIVE", "active", "ACTIVE ", None]
            ),
            choice(
                ["0", "-5", "999.99", "1000", "50000.01", "100000", "99999999.99", None]
            ),
            choice(["2008-01-01", "2024-04-01", "2024-04-02", None]),
            choice(DOCUMENTS),
        )

    def make_attendance(ids):
        day = datetime.date(2024, 12, 29) + datetime.timedelta(
            choice([0, 1, 2, 3, 4, 6, 8, 9, 40])
        )
        return (
            choice(ids),
            random_employee_id(),
            choice([day] * 9 + [None]),
            choice(
                [
                    "PRESENT",
                    "PRESENT",
                    "ABSENT",
                    "ABSENT",
                    "ABSENT",
                    "HALF_DAY",
                    "present",
                    None,
                ]
            ),
            choice(["8", "7.25", "7.24", "-1.05", "0", "99.99", None]),
        )

    def make_review(ids):
        return (
            choice(ids),
            random_employee_id(),
            choice(
                ["Q4-2023", "Q1-2024", "Q2-2024", "Q1-2025"] * 3
                + ["Q5-2024", "Q1-2026\n", None]
            ),
            choice(["4.9", "5", "7.9", "8", "9.5", "-0.5", "99.9", None]),
            choice(
                ["Good team work.", "Slow stock count,\nbut good team work", "", None]
            ),
        )

    def make_alert(ids):
        return (
            choice(ids),
            random_employee_id() or 2,
            choice(["-1", "24.99", "25", "49.99", "50", "74.99", "75"]),
            choice(["Overtime", None]),
            choice(["OPEN", "OPEN", "RESOLVED", "open", None]),
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_table(make_row, ids, count):
        return with_duplicates([make_row(ids) for _ in range(count)])

    def make_change_feed(make_row, ids, existing_rows):
        changes = []
        for step in range(70):
            image = choice([make_row(ids), make_row(ids), choice(existing_rows)])
            # Simulate clock skew, so timestamp order does not always match change id order.
            changed_at = START + datetime.timedelta(
                minutes=10 * (step + choice([0, 0, -9]))
            )
            if rng.random() < 0.4:
                changes.append(
                    (2 * step, changed_at, "DELETE", True, image[0], *make_row(ids)[1:])
                )
                changes.append((2 * step + 1, changed_at, "INSERT", True, *image))
            else:
                action = choice(["INSERT", "INSERT", "INSERT", "DELETE", "insert"])
                changes.append(
                    (2 * step, changed_at, action, choice([False] * 5 + [True]), *image)
                )
        return with_duplicates(changes)

    employees = make_table(make_employee, EMPLOYEE_IDS, 56)
    tables = {
        "department": with_duplicates(
            [
                (
                    choice(range(5)),
                    name,
                    choice(["North", "South", None]),
                    choice(["Ana", None]),
                )
                for name in [
                    "Sales",
                    "Sales",
                    "sales",
                    "Café",
                    "Stores",
                    "Empty",
                    None,
                    None,
                ]
            ]
        ),
        "employee": employees,
        "employee_extract": with_duplicates(employees[10:])
        + make_table(make_employee, range(35, 45), 10),
        "attendance": make_table(make_attendance, range(400), 300),
        "performance_review": make_table(make_review, range(200), 150),
        "attrition_alert": make_table(make_alert, range(60), 80),
    }
    tables["employee_changes"] = make_change_feed(
        make_employee, [1, 2, 40, 41, 42, 43], employees
    )
    tables["attendance_changes"] = make_change_feed(
        make_attendance, range(390, 420), tables["attendance"]
    )
    tables["review_changes"] = make_change_feed(
        make_review, range(190, 220), tables["performance_review"]
    )
    tables["alert_changes"] = make_change_feed(
        make_alert, range(50, 70), tables["attrition_alert"]
    )
    tables["staged_file"] = [
        (path, START, text) for path, text in generate_edge_case_files(rng).items()
    ]
    targets = ["EMPLOYEE", "EMPLOYEE", "ATTENDANCE", "EMPLOYEE_METADATA", "employee"]
    tables["load_history"] = with_duplicates(
        [
            (
                path,
                choice(targets),
                START + datetime.timedelta(minutes=choice([-31, -30, 0, 30])),
                name,
            )
            for path, *_ in [("gone/employee.csv",)] * 3
            + rng.sample(tables["staged_file"], 25)
            for name in choice([[None], ["feed"], [None, "feed"]])
        ]
    )
    return tables


def generate_edge_case_files(rng: random.Random) -> dict[str, str]:
    """Generate staged file contents, keyed by path."""
    choice = rng.choice

    def make_csv_line(column_types, error_rate):
        cells = [
            choice(
                (INVALID_CELLS if rng.random() < error_rate else VALID_CELLS)[
                    column_type
                ]
            )
            for column_type in column_types
        ]
        if not error_rate and column_types[2] == "number":
            cells[2] = "75"
        return ",".join(
            choice([cells] * 6 + [cells[:3], [*cells, "extra", ""], ["  "], []])
        )

    def make_csv_text(column_types, error_rate):
        line_ending = choice(["\n", "\r\n"])
        lines = [choice(["id,more", "", "1,2"])] + [
            make_csv_line(column_types, error_rate) for _ in range(14)
        ]
        return line_ending.join(lines) + choice(["", line_ending])

    files = {
        "departments.csv": make_csv_text(CSV_COLUMN_TYPES["departments"], 0),
        "misc/employee.CSV": "h\n1",
    }
    for name, column_types in CSV_COLUMN_TYPES.items():
        files |= {
            f"{name}.csv_parts/a b+é%20[1].csv": make_csv_text(column_types, 0.1),
            f"{name}.csv_parts/faulty.csv": make_csv_text(column_types, 0.4),
            f"{name}.csv_parts/empty.csv": "",
            f"{name}.csv_parts/header.csv": "id,more\r\n",
            f"{name}.csv_parts/twice.csv": "id,more\nid,more\n,\n",
            f"{name}.csv_parts/draft.csv.tmp": "id\n1",
            f"drops/{name}.csv": make_csv_text(column_types, 0),
            f"drops/{name} 2.csv": make_csv_text(column_types, 0),
        }
    files["drops/employee_attendance.csv"] = files["drops/attendance.csv"]
    for index, text in enumerate(JSON_FILES):
        files[f"employee_metadata.json/{index}.json"] = text
        files[f"exports/employee_performance_review_{9 - index}.json"] = text
    return files
