"""Bronze layer: every source record, unchanged, with an ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyloom.plans.entities import ENTITIES, Entity
from tallyloom.plans.warehouse import Warehouse
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import SourceFormat
from tallyloom.sources.scratch import materialize


def add_ingestion_timestamp(records: DataFrame, run_time: datetime) -> DataFrame:
    """Add an ``ingestion_timestamp`` shared by all rows of the run."""
    return records.withColumn("ingestion_timestamp", lit(run_time))


def load_bronze(warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES) -> None:
    """Overwrite the bronze tables from the current source files, reading each file once."""

    def load_entity(entity: Entity) -> None:
        warehouse.bronze.write(entity.bronze, _read_source_records(warehouse, entity))

    run_concurrently(
        warehouse.spark, *(partial(load_entity, entity) for entity in entities)
    )


def delivered(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read an entity's bronze rows directly from the source, for jobs without a bronze table.

    Line numbers in text sources depend on Spark's file splits, which can change as executors are
    added or removed. Text sources are therefore read once and materialized in a scratch table.
    """
    records = _read_source_records(warehouse, entity)
    is_text = warehouse.settings.deliveries[entity.name].form is SourceFormat.TEXT
    return materialize(records, entity.name) if is_text else records


def _read_source_records(warehouse: Warehouse, entity: Entity) -> DataFrame:
    records = warehouse.settings.deliveries[entity.name].records(
        warehouse.spark, entity.layout
    )
    return add_ingestion_timestamp(records, warehouse.settings.run_time)
