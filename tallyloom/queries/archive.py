"""Access to a folder of archived extracts and the pipeline stages derived from it."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyloom import model
from tallyloom.operators.packed import packed_lookup
from tallyloom.operators.relational import fits_in_broadcast, prepare_lookup_table
from tallyloom.plans import gold
from tallyloom.plans.account_updates import ACCOUNT_UPDATES, get_valid_updates
from tallyloom.plans.assessment import RuleEvaluator
from tallyloom.plans.bronze import delivered, add_ingestion_timestamp
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity
from tallyloom.plans.silver import build_account_owners, by_month
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality.rules import RuleConfig, default_rules
from tallyloom.session import run_concurrently
from tallyloom.settings import Settings, StreamSettings
from tallyloom.sources.deliveries import SourceExtract, SourceFormat
from tallyloom.sources.scratch import LazyPath, materialize, scratch_path
from tallyloom.streaming.feed import ARCHIVE_COLUMNS
from tallyloom.streaming.replay import Replay

# Snapshot timestamp of the archived full extracts.
EXTRACT_TIME = datetime(2026, 1, 1, tzinfo=UTC)

_TABLES = {
    SourceFormat.FIELDS: {
        "customers": "raw_customers",
        "accounts": "raw_accounts",
        "transactions": "raw_transactions",
    },
    SourceFormat.LINES: {
        "customers": "customer_lines",
        "accounts": "account_lines",
        "transactions": "transaction_lines",
    },
}


def load_rules_with_orphans_flagged() -> RuleConfig:
    """Return the default rules, overridden to load and flag transactions on unknown accounts."""
    return default_rules().with_rule(
        "transactions",
        "orphaned_transactions",
        disposition="flag",
        handling_action="FLAGGED",
    )


class Archive:
    """The Parquet tables in ``folder``, with a new, empty warehouse configured to load them.

    ``customers``, ``accounts`` and ``transactions`` are lazily evaluated silver tables, so a report
    reads and casts only the columns it needs. The ``store`` methods write tables, and only
    they need a scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        form: SourceFormat = SourceFormat.FIELDS,
        rules: RuleConfig | None = None,
        run_time: datetime = EXTRACT_TIME,
    ):
        self.spark = spark
        self.folder = folder
        self.output = LazyPath(lambda: scratch_path(spark, "warehouse"))
        settings = Settings(
            deliveries={
                name: SourceExtract(self.path(t), form)
                for name, t in _TABLES[form].items()
            },
            bronze_path=self.output / "bronze",
            silver_path=self.output / "silver",
            gold_path=self.output / "gold",
            report_path=self.output / "dq_report.json",
            run_time=run_time,
            rules=rules or default_rules(),
        )
        self.warehouse = Warehouse(spark, settings)
        self._records: dict[str, DataFrame] = {}

    @property
    def settings(self) -> Settings:
        return self.warehouse.settings

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def records(self, entity: Entity) -> DataFrame:
        """Return an entity's bronze rows."""
        if entity.name not in self._records:
            self._records[entity.name] = delivered(self.warehouse, entity)
        return self._records[entity.name]

    def conformed(self, entity: Entity) -> DataFrame:
        """Return all of an entity's rows, cast to their target types."""
        return entity.conform(self.records(entity), self.settings.rules)

    def assessed(self, entity: Entity) -> DataFrame:
        """Return all of an entity's rows with their data quality issues."""
        return self._assessor(entity).assess(
            self.records(entity), self._parents(entity)
        )

    def winners(self, entity: Entity) -> DataFrame:
        """Return rows deduplicated by key with their issues, including rows the rules exclude."""
        return self._assessor(entity).assess_winners(
            self.records(entity), self._parents(entity)
        )

    def loaded(self, entity: Entity) -> DataFrame:
        return self.warehouse.assessor(entity).loaded(self.winners(entity))

    def _assessor(self, entity: Entity) -> RuleEvaluator:
        if entity is TRANSACTIONS:
            return self._transaction_assessor
        return self.warehouse.assessor(entity)

    @cached_property
    def _transaction_assessor(self) -> RuleEvaluator:
        evaluator = self.warehouse.assessor(TRANSACTIONS)
        return (
            evaluator
            if self._few_owners
            else evaluator.spreading(self.records(TRANSACTIONS))
        )

    def _parents(self, entity: Entity) -> DataFrame | None:
        if entity is TRANSACTIONS:
            return self.owners
        return self.customer_lookup if entity is ACCOUNTS else None

    @cached_property
    def customers(self) -> DataFrame:
        return self.loaded(CUSTOMERS)

    @cached_property
    def customer_lookup(self) -> DataFrame:
        return prepare_lookup_table(self.customers, "customer_id")

    @cached_property
    def banded_customers(self) -> DataFrame:
        return self.customers.withColumn(
            "age_band", gold.customer_age_band(self.settings.run_date)
        )

    @cached_property
    def delivered_accounts(self) -> DataFrame:
        """The latest record for each account, including accounts with an unknown owner."""
        return self.winners(ACCOUNTS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.warehouse.assessor(ACCOUNTS).loaded(self.delivered_accounts)

    @cached_property
    def owners(self) -> DataFrame:
        """The account-to-customer lookup, prepared for joins. The raw accounts bound its size."""
        owners = build_account_owners(self.accounts)
        return (
            broadcast(owners)
            if self._few_owners
            else prepare_lookup_table(owners, "account_id")
        )

    @cached_property
    def _few_owners(self) -> bool:
        return fits_in_broadcast(build_account_owners(self.records(ACCOUNTS)))

    @cached_property
    def transactions(self) -> DataFrame:
        return self.loaded(TRANSACTIONS)

    @cached_property
    def update_records(self) -> DataFrame:
        """The daily account extracts, as bronze rows."""
        extracts = SourceExtract(self.path("account_updates"), SourceFormat.FIELDS)
        records = extracts.records(self.spark, ACCOUNT_UPDATES.layout)
        return add_ingestion_timestamp(records, self.settings.run_time)

    @cached_property
    def updates(self) -> DataFrame:
        """The valid rows of the daily account extracts, cast to their target types."""
        return get_valid_updates(
            self.update_records, self.customer_lookup, self.settings.rules
        )

    def store_columns(self, *columns: str) -> DataFrame:
        """Materialize selected silver transaction columns for reports that read them repeatedly."""
        return materialize(self.transactions.select(*columns), "transactions")

    def store_customers(self) -> DataFrame:
        return self.warehouse.silver.write(model.SILVER_CUSTOMERS, self.customers)

    def store_accounts(self) -> DataFrame:
        return self.warehouse.silver.write(model.SILVER_ACCOUNTS, self.accounts)

    def store_transactions(self) -> DataFrame:
        df = self.whole_transactions(packed=True)
        return self.warehouse.silver.write(model.SILVER_TRANSACTIONS, df)

    def whole_transactions(self, packed: bool = False) -> DataFrame:
        """Prepare ``transactions`` for writing with one shuffle, either by account or by month.

        ``packed`` compresses rows for the account shuffle but prevents filter pushdown past it.
        """
        evaluator = self._assessor(TRANSACTIONS)
        resolved = self._settled_transactions
        if resolved is None:
            records = self.records(TRANSACTIONS)
            markers = materialize(evaluator.marks(records), "marks")
            return evaluator.loaded(
                evaluator.assess_by_marks(records, markers, self.owners)
            )
        if packed and not self._few_owners:
            owners = materialize(self.owners, "owners")
            return evaluator.loaded(
                evaluator.assess_settled(resolved, owners, packed_lookup)
            )
        loaded = evaluator.loaded(evaluator.assess_marked(resolved, self.owners))
        return by_month(loaded) if self._few_owners else loaded

    @cached_property
    def _settled_transactions(self) -> DataFrame | None:
        return self.warehouse.assessor(TRANSACTIONS).settle_copies(
            self.records(TRANSACTIONS)
        )

    def store_star(self) -> Warehouse:
        """Write the three silver tables, without a quarantine table, and build gold from them."""
        run_concurrently(
            self.spark,
            self.store_customers,
            self.store_accounts,
            self.store_transactions,
        )
        gold.build_gold(self.warehouse)
        return self.warehouse

    def replay_feed(self, **options) -> Replay:
        """Stage the archived events for replay and set them as the warehouse's streaming source."""
        reader = self.spark.read.schema(model.ddl(ARCHIVE_COLUMNS))
        replay = Replay(reader.parquet(self.path("stream_events")), SourceFormat.FIELDS)
        stream = StreamSettings(replay.feed, f"{self.output}/stream_gold", **options)
        self.warehouse = Warehouse(self.spark, replace(self.settings, stream=stream))
        return replay
