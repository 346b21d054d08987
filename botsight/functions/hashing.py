"""Deterministic row assignment from a key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import SPLIT_SEED, TRAIN_CUTOFF


def key_hash32(*parts: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('seed|part1|part2...') read as an unsigned number."""
    text = F.concat_ws("|", F.lit(str(seed)), *parts)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint")


def hash_split(actor_id: Column, day: Column, seed: int = SPLIT_SEED,
               cutoff: int = TRAIN_CUTOFF) -> Column:
    """'train' or 'test' from the key alone, independent of row order or partitioning."""
    h = key_hash32(actor_id, F.date_format(day, "yyyy-MM-dd"), seed=seed)
    return F.when(h < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
