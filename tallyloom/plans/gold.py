"""Gold layer: a star schema with customer and account dimensions and a transaction fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from tallyloom import model
from tallyloom.functions.calendar import age_band, age_in_mean_years
from tallyloom.operators.keys import (
    find_key_collisions,
    hash_key,
    add_sequence_key,
    add_unique_hash_key,
)
from tallyloom.operators.packed import join_wide_lookup
from tallyloom.operators.relational import (
    align_schema,
    create_literal_df,
    fits_in_broadcast,
    exclude_existing_keys,
)
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality.rules import RuleConfig
from tallyloom.session import run_concurrently
from tallyloom.sources.layers import conform_to_table
from tallyloom.sources.scratch import materialize

STAR_TABLES = (model.DIM_CUSTOMERS, model.DIM_ACCOUNTS, model.FACT_TRANSACTIONS)

# Published age bands mapped to their lower bounds. Minors have no band.
AGE_BANDS = {"18-25": 18, "26-35": 26, "36-45": 36, "46-55": 46, "56-65": 56, "65+": 65}

# Real ids are trimmed, so they cannot collide with this padded sentinel.
UNKNOWN_MEMBER_ID = " UNKNOWN "


def customer_age_band(as_of: date) -> Column:
    """Return the published age band of a silver customer as of the given date."""
    return age_band(age_in_mean_years("dob", as_of), AGE_BANDS)


def dim_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension, keyed in id order, without names, identity number or DOB."""
    with_age_band = customers.withColumn("age_band", customer_age_band(as_of))
    return build_keyed_dimension(with_age_band, model.DIM_CUSTOMERS)


def derive_account_attributes(accounts: DataFrame) -> DataFrame:
    """Add dimension attributes to silver accounts. Only credit accounts keep a credit limit."""
    credit_limit = when(col("account_type") == "CREDIT", col("credit_limit"))
    return accounts.withColumns(
        {"customer_id": col("customer_ref"), "credit_limit": credit_limit}
    )


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Build the account dimension, assigning surrogate keys in id order."""
    return build_keyed_dimension(
        derive_account_attributes(accounts), model.DIM_ACCOUNTS
    )


def build_keyed_dimension(rows: DataFrame, table: model.Table) -> DataFrame:
    """Build a dimension, assigning surrogate keys (first column) in natural key (second) order."""
    surrogate_key, natural_key, *attributes = table.columns
    return conform_to_table(
        add_sequence_key(
            rows.select(natural_key, *attributes), surrogate_key, [natural_key]
        ),
        table,
    )


def build_unknown_member(spark: SparkSession, table: model.Table) -> DataFrame:
    """Build the dimension's placeholder row for unknown accounts or customers."""
    surrogate_key = next(iter(table.columns))
    unknown_member = create_literal_df(
        spark,
        [(model.UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_ID, UNKNOWN_MEMBER_ID)],
        {surrogate_key: "bigint", "account_id": "string", "customer_id": "string"},
    )
    return align_schema(unknown_member, table.columns)


def allows_orphans(
    rule_config: RuleConfig, sources: Sequence[str] = ("accounts", "transactions")
) -> bool:
    """Return whether the rules for any of ``sources`` allow rows with an unknown parent."""
    return not all(
        any(
            rule.check in ("unknown_parent", "no_parent")
            for rule in rule_config.sources[name].excluding
        )
        for name in sources
    )


def map_orphan_owners_to_unknown(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Replace each ``customer_ref`` that matches no customer with the unknown member id."""
    customer_lookup = customers.selectExpr(
        "customer_id AS customer_ref", "customer_id AS owner"
    )
    owner = coalesce("owner", lit(UNKNOWN_MEMBER_ID))
    return accounts.join(customer_lookup, "customer_ref", "left").withColumn(
        "customer_ref", owner
    )


def resolve_keys(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``account_sk``, ``customer_id`` and ``customer_sk`` from the dimensions, null if absent.

    The stored dimensions are joined to each other first, so the transactions are joined only once.
    If the transactions are also materialized, pass ``required_columns`` to shuffle only those
    columns, in compressed form.
    """
    dimension_keys = accounts.select("account_id", "account_sk", "customer_id").join(
        customers.select("customer_id", "customer_sk"), "customer_id", "left"
    )
    rows = transactions.drop("customer_id")
    if fits_in_broadcast(accounts.select("account_id", "customer_id")):
        return rows.join(broadcast(dimension_keys), "account_id", "left")
    if not required_columns:
        return rows.join(dimension_keys, "account_id", "left")
    unused_columns = {*rows.columns, *dimension_keys.columns} - {
        "account_id",
        *required_columns,
    }
    dimension_keys = materialize(dimension_keys.drop(*unused_columns), "dimension-keys")
    return join_wide_lookup(
        rows.drop(*unused_columns), dimension_keys, "account_id", skewed=True
    )


def fact_transactions(
    keyed_transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the fact table from silver transactions keyed by :func:`add_transaction_keys`."""
    default_keys = dict.fromkeys(
        ["account_sk", "customer_sk"], model.UNKNOWN_MEMBER_KEY
    )
    fact_columns = list(model.FACT_TRANSACTIONS.columns)
    resolved = resolve_keys(
        keyed_transactions, accounts, customers, fact_columns
    ).fillna(default_keys)
    return conform_to_table(resolved, model.FACT_TRANSACTIONS)


def add_transaction_keys(
    transactions: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Add a unique ``transaction_sk`` to materialized transactions, avoiding keys in ``taken``."""
    return add_unique_hash_key(transactions, "transaction_sk", "transaction_id", taken)


def add_stable_transaction_keys(
    transactions: DataFrame, published: DataFrame, taken: DataFrame
) -> DataFrame:
    """Add ``transaction_sk``, preserving ``published`` keys. New rows avoid the keys in ``taken``.

    A key is the hash of its id unless it is a negative fallback key, so only those few are joined
    to the transactions. A new row needs one only on a hash collision, so only colliding ids are
    looked up.
    """
    candidate_keys = transactions.select(
        "transaction_id", hash_key("transaction_id").alias("claim")
    )
    # A taken key with no id gets an empty one. No real id is empty, so any match is a collision.
    existing_id_expr = (
        "nvl(transaction_id, '')" if "transaction_id" in taken.columns else "''"
    )
    all_keys = candidate_keys.union(
        taken.selectExpr(existing_id_expr, "transaction_sk")
    )
    collisions = materialize(
        find_key_collisions(all_keys, "claim", "transaction_id"), "contested"
    )
    colliding_ids = candidate_keys.join(collisions, "claim", "left_semi").drop("claim")
    new_ids = exclude_existing_keys(
        materialize(colliding_ids, "rivals"), published, ["transaction_id"]
    )
    new_keys = add_transaction_keys(materialize(new_ids, "unpublished"), taken)
    fallback_keys = new_keys.unionByName(published.select(*new_keys.columns)).filter(
        "transaction_sk < 0"
    )
    joined = transactions.join(
        materialize(fallback_keys, "spare-keys"), "transaction_id", "left"
    )
    surrogate_key = coalesce("transaction_sk", hash_key("transaction_id"))
    return joined.withColumn("transaction_sk", surrogate_key)


def publish_dim_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    dimension = dim_customers(customers, warehouse.settings.run_date)
    return publish_dimension(warehouse, model.DIM_CUSTOMERS, dimension)


def publish_dim_accounts(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    return publish_dimension(warehouse, model.DIM_ACCOUNTS, dim_accounts(accounts))


def publish_dimension(
    warehouse: Warehouse, table: model.Table, rows: DataFrame
) -> DataFrame:
    """Overwrite a dimension, adding an unknown member if the rules allow orphans."""
    if allows_orphans(warehouse.settings.rules):
        rows = conform_to_table(rows, table).unionByName(
            build_unknown_member(warehouse.spark, table)
        )
    return warehouse.gold.write(table, rows)


def publish_star(
    warehouse: Warehouse,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
) -> None:
    """Rebuild the star schema from the given silver rows and expose its tables to Spark SQL."""
    if allows_orphans(warehouse.settings.rules, ["accounts"]):
        accounts = map_orphan_owners_to_unknown(accounts, customers)
    customer_dimension, account_dimension, keyed_transactions = run_concurrently(
        warehouse.spark,
        lambda: publish_dim_customers(warehouse, customers),
        lambda: publish_dim_accounts(warehouse, accounts),
        lambda: add_transaction_keys(transactions),
    )
    fact = fact_transactions(keyed_transactions, account_dimension, customer_dimension)
    warehouse.gold.write(model.FACT_TRANSACTIONS, fact)
    warehouse.gold.expose(*STAR_TABLES)


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild the star schema using only the stored silver tables."""
    silver_tables = (
        model.SILVER_CUSTOMERS,
        model.SILVER_ACCOUNTS,
        model.SILVER_TRANSACTIONS,
    )
    publish_star(warehouse, *map(warehouse.silver.read, silver_tables))
