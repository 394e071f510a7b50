"""Cutting lineage through the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acctstrata.sources.shared import shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, where it outlives the executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
