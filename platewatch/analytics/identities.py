"""Entity resolution for permits that belong to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.sql import aliased_columns
from platewatch.functions.text import matches, trim_to_null
from platewatch.operators.components import connected_components
from platewatch.operators.skew import salted_join

PREMISES_FIELDS = ("dba", "building", "street", "boro")

# Ten digits that are not all identical, which excludes placeholders such as 0000000000.
_VALID_PHONE_PATTERN = r"\A(?!([0-9])\1{9})[0-9]{10}\z"


def resolve_identities(restaurants_df: DataFrame) -> DataFrame:
    """Group permits that share a phone number, or a name and address, directly or transitively.

    Each permit is linked to the lowest one with the same match key, so n permits sharing a phone number produce
    n edges instead of n^2. Each group is identified by its lowest ``camis``.
    """
    phone_key = f"IF({matches('phone', _VALID_PHONE_PATTERN)}, array(phone), NULL)"
    has_premises_fields = " AND ".join(
        f"{trim_to_null(name)} IS NOT NULL" for name in PREMISES_FIELDS
    )
    premises_key = f"IF({has_premises_fields}, array({', '.join(f'lower(trim({name}))' for name in PREMISES_FIELDS)}), NULL)"
    match_keys_df = restaurants_df.selectExpr(
        "camis AS a", f"stack(2, {phone_key}, {premises_key}) AS evidence"
    ).filter("evidence IS NOT NULL")
    shared_keys_df = (
        match_keys_df.groupBy("evidence")
        .agg(*aliased_columns(b="min(a)", permits="count(*)"))
        .filter("permits > 1")
    )

    components_df = connected_components(
        salted_join(match_keys_df, shared_keys_df, ["evidence"], row_key="a")
    ).withColumnRenamed("node", "camis")
    groups_df = components_df.groupBy("component").agg(
        *aliased_columns(lowest="min(camis)", size="count(*)")
    )
    members_df = salted_join(components_df, groups_df, ["component"], row_key="camis")
    return restaurants_df.join(members_df, "camis", "left").select(
        "camis",
        *aliased_columns(
            group_camis="coalesce(lowest, camis)", group_size="coalesce(size, 1)"
        ),
    )
