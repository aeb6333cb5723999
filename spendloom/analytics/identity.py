"""Identity resolution for customer accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, translate, trim

from spendloom.operators.components import connected_components
from spendloom.operators.joins import join_lookup
from spendloom.sources.tables import read_snapshots
from spendloom.storage.scratch import materialize


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked, directly or transitively, by a shared current or past email.

    Accounts sharing an email are linked to the lowest customer ID among them rather than
    pairwise, so a placeholder address on a million accounts produces only a million edges.
    """
    customer_emails = materialize(
        read_snapshots(spark, data_dir)
        .filter(isnotnull("customer_id"))
        .select("customer_id", "email")
        .distinct()
        .withColumn("email", normalized_email(col("email")))
    )
    with_email = customer_emails.filter("email != ''")
    shared_emails = (
        with_email.groupBy("email")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("greatest"))
        .filter("a != greatest")
    )
    edges = join_lookup(
        with_email.withColumnRenamed("customer_id", "b"), shared_emails, ["email"]
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    linked_customers = join_lookup(members, groups, ["component"])
    all_customers = customer_emails.select("customer_id").distinct()
    return all_customers.join(linked_customers, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def normalized_email(email: Column) -> Column:
    """Trim surrounding spaces from an email and lowercase its ASCII letters only."""
    return translate(trim(email), ascii_uppercase, ascii_lowercase)
