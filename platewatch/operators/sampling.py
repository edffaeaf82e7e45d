"""Stratified sampling with an exact sample size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import LongType

from platewatch.runtime import create_local_dataframe, materialize
from platewatch.schemas import build_schema


def _allocate_sample_sizes(
    stratum_counts: Mapping[str, int], size: int
) -> dict[str, int]:
    """Allocate ``size`` proportionally across the strata using the largest remainder method."""
    total = sum(stratum_counts.values())
    size = min(size, total)
    quotas = {name: count * size // total for name, count in stratum_counts.items()}
    by_remainder = sorted(
        stratum_counts,
        key=lambda name: (quotas[name] * total - stratum_counts[name] * size, name),
    )
    for name in by_remainder[: size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows (or all, if fewer), keeping each stratum within one row of its proportional share.

    ``stratum`` must be a non-null, low-cardinality string column. Each stratum contributes the rows with the lowest
    hashes of the unique ``key``, so the sample is deterministic regardless of partitioning. A histogram over the 63
    possible hash bit lengths gives a cutoff per stratum, and only the rows within it, at most about twice the quota,
    are sorted.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({key}, {seed}), 1)"
    hashed_df = materialize(
        df.selectExpr(
            "*", f"{hash_expr} AS _ticket", f"length(bin({hash_expr})) AS _bits"
        )
    )
    histogram = sorted(hashed_df.groupBy(stratum, "_bits").count().collect())

    stratum_counts: Counter[str] = Counter()
    bucket_offsets: dict[tuple[str, int], int] = {}
    for name, bits, count in histogram:
        bucket_offsets[name, bits] = stratum_counts[name]
        stratum_counts[name] += count
    quotas = _allocate_sample_sizes(stratum_counts, size)
    candidate_buckets = [
        (name, bits, quotas[name])
        for (name, bits), offset in bucket_offsets.items()
        if offset < quotas[name]
    ]
    schema = build_schema(
        (stratum, "_bits", "_quota"), _bits=LongType(), _quota=LongType()
    )
    return (
        hashed_df.join(
            broadcast(
                create_local_dataframe(df.sparkSession, candidate_buckets, schema)
            ),
            [stratum, "_bits"],
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {stratum} ORDER BY _ticket, {key}) AS _place",
        )
        .filter("_place <= _quota")
        .select(*df.columns)
    )
