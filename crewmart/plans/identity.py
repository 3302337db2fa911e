"""Identity resolution: find employee ids that belong to the same person, such as a rehire."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.operators.components import find_connected_components
from crewmart.operators.joins import join_summary


def identity_clusters(employee: DataFrame) -> DataFrame:
    """Cluster employee ids that are connected, directly or transitively, by shared email addresses.

    Each id is linked only to the lowest id with the same email, so a widely shared placeholder
    address adds just one edge per employee.
    """
    normalized_email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    emails = employee.select("employee_id", normalized_email.alias("address")).filter(
        F.col("address") != ""
    )
    shared_emails = (
        emails.groupBy("address")
        .agg(
            F.min("employee_id").alias("lowest_id"),
            F.max("employee_id").alias("highest_id"),
        )
        .filter(F.col("lowest_id") < F.col("highest_id"))
    )
    edges = join_summary(emails, shared_emails, ["address"]).select(
        "employee_id", "lowest_id"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "employee_id")

    sizes = roots.groupBy(F.col("root").alias("cluster_id")).agg(
        F.count("*").alias("linked_ids")
    )
    members = (
        employee.select("employee_id")
        .distinct()
        .join(roots, "employee_id", "left")
        .select("employee_id", F.coalesce("root", "employee_id").alias("cluster_id"))
    )
    return join_summary(members, sizes, ["cluster_id"], "left").select(
        "employee_id",
        "cluster_id",
        (F.zeroifnull("linked_ids") + 1).alias("cluster_size"),
    )
