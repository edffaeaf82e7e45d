"""Restaurant attribute history (SCD Type 2). The store itself keeps only the first values ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.sql import column_map, aliased_columns
from platewatch.operators.skew import last_per_key
from platewatch.schemas import FILE_ORDER_COLUMNS

TRACKED_FIELDS = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
)


def restaurant_versions(records: DataFrame) -> DataFrame:
    """Return one version per permit for each run of consecutive inspection dates with unchanged attributes.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. The latest record for each date is used, and its nulls
    are forward-filled. Records are deduplicated to one per permit and date before windowing, so the size of each
    window partition is bounded by the number of dates.
    """
    order_columns = ("record_date", *FILE_ORDER_COLUMNS)
    dated_records = records.filter("inspection_date IS NOT NULL").select(
        "camis", "inspection_date", *TRACKED_FIELDS, *order_columns
    )
    permit_window = "OVER (PARTITION BY camis ORDER BY inspection_date)"
    tracked_struct = f"struct({', '.join(TRACKED_FIELDS)})"
    return (
        last_per_key(dated_records, ["camis", "inspection_date"], order_columns)
        .withColumns(
            column_map(
                **{
                    name: f"last({name}, true) {permit_window}"
                    for name in TRACKED_FIELDS
                }
            )
        )
        .selectExpr(
            "*",
            f"{tracked_struct} IS DISTINCT FROM lag({tracked_struct}) {permit_window} AS changed",
        )
        .selectExpr("*", f"INT(count_if(changed) {permit_window}) AS version")
        .groupBy("camis", "version", *TRACKED_FIELDS)
        .agg(*aliased_columns(valid_from="min(inspection_date)", visit_days="count(*)"))
        .selectExpr(
            "* EXCEPT (visit_days)",
            "lead(valid_from) OVER (PARTITION BY camis ORDER BY version) AS valid_to",
            "visit_days",
        )
    )
