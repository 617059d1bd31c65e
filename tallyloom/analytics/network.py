"""Graph analytics on customers linked by shared devices and mobile numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyloom.operators.graph import find_component_roots, find_nearest_sources
from tallyloom.operators.relational import lookup
from tallyloom.sources.scratch import materialize


def shared_identifiers(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return a row per customer and shared identifier, with its lowest customer ID as ``first_user``."""
    devices = transactions.selectExpr(
        "customer_id", "'device:' || device_id AS identifier"
    )
    mobile_numbers = accounts.selectExpr(
        "customer_ref AS customer_id", "'mobile:' || mobile_number AS identifier"
    )
    edges = materialize(
        devices.unionByName(mobile_numbers).dropna().distinct(), "identifiers"
    )
    shared_ids = (
        edges.groupBy("identifier")
        .agg(F.min("customer_id").alias("first_user"), count("*").alias("users"))
        .filter("users > 1")
    )
    return materialize(lookup(edges, shared_ids, "identifier"), "shared-identifiers")


def find_customer_components(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each customer with the lowest customer ID and size of their connected component."""
    roots = find_component_roots(edges.select("customer_id", "first_user")).toDF(
        "customer_id", "root"
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    members = customers.join(roots, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(root, customer_id) AS group_id"
    )
    members_with_counts = lookup(members, non_root_counts, "group_id", "left")
    return members_with_counts.selectExpr(
        *members.columns, "coalesce(others, 0) + 1 AS group_size"
    )


def compute_failed_kyc_distance(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute hops to the nearest KYC-failed customer, for failed customers and those linked to one."""
    failed_nodes = customers.filter("kyc_status = 'FAILED'").selectExpr(
        "customer_id AS node"
    )
    memberships = edges.selectExpr("customer_id AS node", "identifier AS hub")
    return find_nearest_sources(memberships, failed_nodes).toDF(
        "customer_id", "hops", "nearest_failed_id"
    )
