"""Role-based access control: the layers granted to each role, and the salary masking policy.

Masking is applied at read time and does not protect the underlying files. To protect those,
restrict each role's storage access to its own extract.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_ADMIN = "ACCOUNTADMIN"
HR_ADMIN = "HR_ADMIN"
HR_ANALYST = "HR_ANALYST"

# The roles allowed to read each masked column. All other roles, including unknown ones, get nulls.
COLUMN_ALLOWED_ROLES = {"salary": (HR_ADMIN, ACCOUNT_ADMIN)}

GRANTED_LAYERS = {
    ACCOUNT_ADMIN: ("raw", "core", "mart"),
    HR_ADMIN: ("raw", "core", "mart"),
    HR_ANALYST: ("core", "mart"),
}


def get_masked_columns(role: str) -> list[str]:
    return [name for name, roles in COLUMN_ALLOWED_ROLES.items() if role not in roles]


def mask_for_role(df: DataFrame, role: str) -> DataFrame:
    """Null out the columns that ``role`` is not allowed to read.

    Apply this directly to the scan, so that filters and aggregates cannot leak a masked value.
    """
    masked_columns = [name for name in df.columns if name in get_masked_columns(role)]
    return df.withColumns(
        {name: F.lit(None).cast(df.schema[name].dataType) for name in masked_columns}
    )
