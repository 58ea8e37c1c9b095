"""Every runnable job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custodian.plans import business, dashboard, demo, logs, records, refresh

Job = Callable[[SparkSession, str], DataFrame]
