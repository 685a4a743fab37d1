"""Random samples and train/test assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def assign_split(df: DataFrame, train_fraction: float, seed: int | None = None,
                 column: str = "split") -> DataFrame:
    """Add ``column`` = ``'train'`` with probability ``train_fraction``, else ``'test'``, row by row.

    The draw depends on the partition a row sits in and its position there.
    Apply it before any shuffle (directly on a scan), where both are fixed by
    the file splits, so that a recomputed partition draws the same values.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn(column, F.when(draw < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def keyed_draw(key: list[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the key columns and the seed: the first 8 hex digits of
    ``md5('<seed>:<key>')`` over 2^32.  It depends on nothing but the row's key."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2 ** 32)


def keyed_sample(df: DataFrame, fraction: float, key: list[str], seed: int = 0) -> DataFrame:
    """Keep the rows whose keyed draw is below ``fraction``: the same rows on every run and every
    partitioning (rows sharing a key are kept or dropped together)."""
    return df.where(keyed_draw(key, seed) < fraction)


def assign_keyed_split(df: DataFrame, train_fraction: float, key: list[str], seed: int = 0,
                       column: str = "split") -> DataFrame:
    """``train`` / ``test`` by the keyed draw, reproducible across runs and partitionings."""
    return df.withColumn(column, F.when(keyed_draw(key, seed) < train_fraction, F.lit("train")).otherwise("test"))
