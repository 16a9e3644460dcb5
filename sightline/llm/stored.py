"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sightline.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a Parquet table under the shared folder and read it back.

    This cuts the lineage: later stages read the table, which survives the loss
    of any executor, instead of computing the frame again.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
