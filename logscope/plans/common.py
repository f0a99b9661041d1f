"""Helpers shared by the complete jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.session import fresh_dir, local_path, require_local, shared_dir
from logscope.sinks.jdbc import embedded_derby_url


def output_dir(spark: SparkSession, job: str, given: str | None) -> str:
    """``given``, or a new folder for this run of ``job`` under the shared folder."""
    return given or fresh_dir(spark, job)


def report_db_url(spark: SparkSession, given: str | None) -> str:
    """``given``, or in a local session an embedded Derby database in the checkpoint folder."""
    if given:
        return given
    require_local(spark, "db_url")
    return embedded_derby_url(local_path(f"{shared_dir(spark)}/logscope/report_db"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Jobs that both publish a result and return it use this so the input is
    read once; a lost executor re-reads the checkpoint, not the input.
    """
    return df.checkpoint(eager=True)
