"""Join strategies for skewed keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config: the maximum size of a broadcast lookup table, and the maximum rows per join key in one task.
BROADCAST_BYTES_CONF = "spark.gatesift.broadcastBytes"
ROWS_PER_SALT_CONF = "spark.gatesift.rowsPerSalt"
_CONF_DEFAULTS = {BROADCAST_BYTES_CONF: 128 * 1024 * 1024, ROWS_PER_SALT_CONF: 250_000}

HOT_KEY_FRACTION = 0.001

_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, None) or _CONF_DEFAULTS[name])


def get_broadcast_threshold(df: DataFrame) -> int:
    return _get_int_conf(df, BROADCAST_BYTES_CONF)


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join in which adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both sides read directly from a shuffle, which is not the case for a side
    that was just grouped by the join keys. Joining on a struct of the keys forces a new shuffle on each side.
    """
    keyed_right = right.withColumn("_keys", F.struct(*keys)).drop(*keys)
    return left.join(keyed_right, F.struct(*keys) == F.col("_keys"), how).drop("_keys")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of a row in a broadcast table, in bytes."""
    overhead = F.lit(
        _ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(df.columns)
    ).cast("long")
    return sum(
        (
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name in df.columns
        ),
        overhead,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its size is within the broadcast threshold."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold, regardless of the planner's estimate.

    If given, ``bound`` is measured instead. It should be at least as large as ``df`` and cheaper to scan, such as
    the table that ``df`` was reduced from.
    """
    return F.broadcast(df) if fits_broadcast(df if bound is None else bound) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to ``keys`` with a broadcast semi-join, dropping rows that a later step would ignore anyway.

    If ``keys`` is too large to broadcast, the shuffle would cancel the benefit, so ``df`` is returned unfiltered.
    """
    return (
        adaptive_skew_join(df, F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each hot key to the number of salts needed to stay within the ``ROWS_PER_SALT_CONF`` limit.

    The result size is capped; any key excluded by the cap holds less than ``HOT_KEY_FRACTION`` of the rows.
    """
    rows_per_salt = _get_int_conf(df, ROWS_PER_SALT_CONF)
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    top_counts = counts.orderBy(F.desc("count")).take(int(1 / HOT_KEY_FRACTION))
    return {
        value: math.ceil(row_count / rows_per_salt) for value, row_count in top_counts
    }


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot_keys: Mapping, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting the fact rows of ``hot_keys`` and replicating their lookup rows.

    The salt is derived from the partition ID, so even identical rows are distributed across tasks.
    """
    if not hot_keys:
        return facts.join(lookup, key, how)
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    num_salts = F.when(
        F.col(key).isin(list(hot_keys)), salts_by_key[F.col(key)]
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized lookup table to a much larger fact table, preserving the column order of ``facts``.

    A small enough lookup table is broadcast to avoid shuffling the facts; otherwise hot keys are salted.
    Hot keys are counted in ``key_source``, if given, to avoid computing ``facts`` twice.
    """
    if fits_broadcast(lookup):
        joined = facts.join(F.broadcast(lookup), key, how)
    else:
        joined = salted_join(
            facts,
            lookup,
            key,
            find_hot_keys(facts if key_source is None else key_source, key),
            how,
        )
    return joined.select(
        *facts.columns, *(name for name in lookup.columns if name != key)
    )
