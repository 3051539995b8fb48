"""Lake layout and session-derived locations.

The shop's home zone is America/Sao_Paulo: offset-free event times
are wall-clock times there, and every local date (event date, arrival date,
run date) is taken in it.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

PIPELINE_TZ = "America/Sao_Paulo"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or write intermediate tables put them here, so
    they survive executor loss.  On a cluster the setting is required.  In local mode,
    where driver and executors are one process, a session without it gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
            path = tempfile.mkdtemp(prefix="run-")
        if not path:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running shoplake jobs")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


@dataclass(frozen=True)
class Lake:
    """Locations of one lake: landing trees and bronze/silver/gold tables."""

    root: str
    fmt: str = "parquet"
    tz: str = PIPELINE_TZ

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing_orders(self) -> str:
        return self.path("landing", "batch", "orders")

    @property
    def landing_events(self) -> str:
        return self.path("landing", "streaming", "events")

    @property
    def landing_rejects(self) -> str:
        return self.path("landing", "streaming", "events_rejects")

    @property
    def bronze_orders(self) -> str:
        return self.path("bronze", "orders")

    @property
    def bronze_events(self) -> str:
        return self.path("bronze", "events")

    @property
    def bronze_event_versions(self) -> str:
        return self.path("bronze", "events_versions")

    @property
    def silver_orders(self) -> str:
        return self.path("silver", "orders")

    @property
    def silver_events(self) -> str:
        return self.path("silver", "events")

    @property
    def gold_fact(self) -> str:
        return self.path("gold", "daily_conversion")

    @property
    def quarantine_orders(self) -> str:
        return self.path("quarantine", "orders")

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)


def run_lake(spark: SparkSession, name: str, fmt: str = "parquet",
             tz: str = PIPELINE_TZ) -> Lake:
    """A fresh lake under the shared checkpoint folder for one job run."""
    root = f"{shared_dir(spark)}/shoplake/{name}-{uuid.uuid4().hex[:12]}"
    return Lake(root=root, fmt=fmt, tz=tz)
