"""Keeping intermediate tables where every executor and the driver can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelens.sources.tables import shared_work_dir


def saved(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept in the checkpoint folder; a lost executor loses none of it."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_work_dir(frame.sparkSession))
    return frame.checkpoint()
