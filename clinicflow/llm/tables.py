"""Reading the corpus tables that the jobs of this package work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``{base}/{name}.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names.

    Every executor reads the file by this path.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
