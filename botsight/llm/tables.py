"""Intermediate tables and hash splits that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into the session's shared folder and read it back.

    Later steps then read finished files: a lost executor costs no more than
    its own tasks, and values drawn during the write cannot change.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def falls_in(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves ``fold`` modulo ``folds``; a null key never does."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def hashed_sample(df: DataFrame, key: list[str], most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, drawn by a hash of the key."""
    share = most / max(df.count(), 1)
    return df.where(F.pmod(F.xxhash64(*key), F.lit(1_000_000)) < share * 1e6)


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes to be new in ``df``."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name
