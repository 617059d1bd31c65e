"""Storage layers shared by the jobs in a pipeline run."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

from tallyloom.plans.assessment import RuleEvaluator
from tallyloom.plans.entities import Entity
from tallyloom.session import configure_session
from tallyloom.settings import Settings
from tallyloom.sources.layers import Layer


class Warehouse:
    """The Spark session, run settings, and bronze, silver and gold layers at the configured paths."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = configure_session(spark)
        self.settings = settings
        self.bronze = Layer(spark, settings.bronze_path, settings.table_format)
        self.silver = Layer(spark, settings.silver_path, settings.table_format)
        self.gold = Layer(spark, settings.gold_path, settings.table_format)
        self._opened = time.monotonic()

    def assessor(self, entity: Entity) -> RuleEvaluator:
        return RuleEvaluator.of(entity, self.settings.rules)

    def elapsed_seconds(self) -> float:
        """Return the seconds elapsed since the run started."""
        return time.monotonic() - self._opened
