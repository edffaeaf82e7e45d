"""The fourteen cleaning rules and their composition.

Each rule is a ``DataFrame -> DataFrame`` step for ``DataFrame.transform``. Rules that rewrite values skip columns
that are missing or no longer strings. Only ``remove_duplicates`` triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from platewatch.functions import text
from platewatch.functions.dates import parse_date
from platewatch.functions.grades import grade_for_score
from platewatch.functions.numbers import are_digits, is_number, to_number
from platewatch.functions.sql import (
    all_not_null,
    column_map,
    literals,
    aliased_columns,
    quoted,
)
from platewatch.operators.filters import where_computed
from platewatch.operators.skew import first_per_key
from platewatch.schemas import CLEANED_SCHEMA, COORDINATE_FIELDS, DATE_FIELDS, FIELDS

Rule = Callable[[DataFrame], DataFrame]

# Fields covered by the title-case, numeric and required-field rules.
TITLE_CASE_FIELDS = ("dba", "boro", "street", "inspection_type")
NUMERIC_FIELDS = (
    "camis",
    "zipcode",
    "score",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
)
REQUIRED_FIELDS = ("camis", "dba")

PHONE_DIGITS = 10

_COLUMNS_PER_METHOD = 7
_VALIDATED_FIELDS = tuple(
    name for name in FIELDS if name in (*NUMERIC_FIELDS, *REQUIRED_FIELDS, "grade")
)

# Lineage columns identify a record's source. They are passed through and never cleaned.
FILE_COLUMNS = ("file_id", "file_name")
LINEAGE_COLUMNS = ("row_id", *FILE_COLUMNS)


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def _string_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in names and dtype == "string"]


def _transform_string_columns(
    df: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL expression to each of ``columns`` that exists and has string type.

    Spark would generate one Java method for all rules and columns, too large for the JVM to compile. Exploding a
    single-element array leaves the data unchanged but makes codegen start a new method after each batch of columns.
    """
    for batch in batched(_string_columns(df, columns), _COLUMNS_PER_METHOD):
        df = df.withColumns(
            column_map(**{name: build_expr(quoted(name)) for name in batch})
        )
        if len(batch) > 2:
            df = df.selectExpr("*", "explode(array(0)) AS _once").drop("_once")
    return df


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles, ignoring padding. Anything but a decimal literal becomes null."""
    return _transform_string_columns(
        df,
        columns,
        lambda column: f"coalesce({to_number(column)}, {to_number(text.strip(column))})",
    )


def enforce_column_layout(df: DataFrame) -> DataFrame:
    """Select the lineage columns and exactly the 27 fields in schema order, adding missing fields as null."""
    input_columns = set(df.columns)
    field_exprs = [
        name if name in input_columns else f"CAST(NULL AS STRING) AS {name}"
        for name in FIELDS
    ]
    return df.selectExpr(*_existing_columns(df, LINEAGE_COLUMNS), *field_exprs)


def normalize_nulls(
    df: DataFrame, columns: Sequence[str] = FIELDS, extra_tokens: Sequence[str] = ()
) -> DataFrame:
    """Replace empty strings and null tokens such as ``N/A`` with null, leaving other values untouched."""
    return _transform_string_columns(
        df,
        columns,
        lambda column: text.null_if_token(column, (*text.NULL_TOKENS, *extra_tokens)),
    )


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    names = [name.strip(text.WHITE_SPACE) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def strip_whitespace(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Strip leading and trailing whitespace from column names and values."""
    return _transform_string_columns(strip_column_names(df), columns, text.strip)


def normalize_whitespace(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Strip values and collapse internal whitespace to single spaces."""
    return _transform_string_columns(df, columns, text.collapse)


def tidy_cells(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Apply the three null-token and whitespace rules in one pass, checking several columns at a time."""
    df = strip_column_names(df)
    for batch in batched(_string_columns(df, columns), _COLUMNS_PER_METHOD):
        flagged_df = df.selectExpr(
            "*", f"{text.are_collapsed([quoted(name) for name in batch])} AS _collapsed"
        )
        df = _transform_string_columns(
            flagged_df, batch, lambda column: text.normalize_text(column, "_collapsed")
        ).drop("_collapsed")
    return df


def normalize_caps(
    df: DataFrame, columns: Sequence[str] = TITLE_CASE_FIELDS
) -> DataFrame:
    """Convert the values in ``columns`` to title case."""
    return _transform_string_columns(df, columns, text.title_case)


def normalize_boro(df: DataFrame) -> DataFrame:
    """Replace borough ``0``, the source's placeholder for an unknown borough, with null."""
    return _transform_string_columns(df, ["boro"], lambda boro: f"nullif({boro}, '0')")


def normalize_coords(df: DataFrame) -> DataFrame:
    """Parse coordinates as doubles. Zero means "not geocoded", so that coordinate and ``location`` become null."""
    if len(_existing_columns(df, COORDINATE_FIELDS)) < len(COORDINATE_FIELDS):
        return df
    updates = {name: f"nullif({name}, 0)" for name in COORDINATE_FIELDS}
    if "location" in df.columns:
        updates["location"] = "IF(latitude = 0 OR longitude = 0, NULL, location)"
    return parse_numbers(df, COORDINATE_FIELDS).withColumns(column_map(**updates))


def infer_dates(df: DataFrame) -> DataFrame:
    """Fill a missing inspection or grade date from the other.

    This runs before parsing, so a malformed date is not mistaken for a missing one.
    """
    if not {"inspection_date", "grade_date"} <= set(df.columns):
        return df
    return df.withColumns(
        column_map(
            inspection_date="coalesce(inspection_date, grade_date)",
            grade_date="coalesce(grade_date, inspection_date)",
        )
    )


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Parse dates in any of the source's formats. Malformed dates become null and their rows are kept."""
    return _transform_string_columns(df, columns, parse_date)


def infer_grades(df: DataFrame) -> DataFrame:
    """Derive missing letter grades from the score."""
    if not {"score", "grade"} <= set(df.columns):
        return df
    parsed_df = parse_numbers(df.selectExpr("*", "score AS _points"), ["_points"])
    return parsed_df.withColumns(
        column_map(grade=f"coalesce(grade, {grade_for_score('_points')})")
    ).drop("_points")


def clean_phone(df: DataFrame) -> DataFrame:
    """Remove non-digits from the phone number and set it to null unless exactly ten digits remain."""
    digits_df = _transform_string_columns(df, ["phone"], text.digits)
    return _transform_string_columns(
        digits_df,
        ["phone"],
        lambda phone: f"IF(length({phone}) = {PHONE_DIGITS}, {phone}, NULL)",
    )


def require_all_fields(df: DataFrame) -> None:
    """Raise ``ValueError`` if any of the 27 fields is missing."""
    missing = [name for name in FIELDS if name not in df.columns]
    if missing:
        raise ValueError(
            f"the input lacks these fields of the flat record: {', '.join(missing)}"
        )


def _type_error_conditions(df: DataFrame) -> dict[str, str]:
    """Map each type-checked field, in schema order, to a non-nullable predicate that is true on a type error."""
    dtypes = dict(df.dtypes)
    valid_conditions = {
        name: is_number(name) for name in NUMERIC_FIELDS if dtypes[name] == "string"
    }
    valid_conditions["grade"] = "(length(grade) = 1)"
    return {
        name: f"({valid_conditions[name]} IS FALSE)"
        for name in FIELDS
        if name in valid_conditions
    }


def _has_type_error(df: DataFrame) -> str:
    """Build a predicate that is true if a row matches any of ``_type_error_conditions``.

    Numeric fields are checked individually only when they are not all plain digits.
    """
    error_conditions = _type_error_conditions(df)
    invalid_grade = error_conditions.pop("grade")
    return f"{invalid_grade} OR NOT {are_digits(list(error_conditions))} AND ({' OR '.join(error_conditions.values()) or 'false'})"


def validate_types(df: DataFrame) -> DataFrame:
    """Drop rows with an invalid numeric field or a multi-character grade, and cast the score to double."""
    require_all_fields(df)
    has_type_error = _has_type_error(df)
    return _transform_string_columns(
        where_computed(df, f"NOT ({has_type_error})"),
        ["score"],
        lambda score: f"CAST({score} AS DOUBLE)",
    )


def drop_nulls(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows with a null required field. If none of the required columns exist, drop only all-null rows."""
    required_columns = _existing_columns(df, required)
    if required_columns:
        return where_computed(df, all_not_null(required_columns))
    return df.dropna(
        how="all", subset=[name for name in df.columns if name not in LINEAGE_COLUMNS]
    )


def deduplicate_with_counts(
    df: DataFrame, compared: Sequence[str] = FIELDS, shown: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate each file on the ``compared`` columns, keeping the first row and the group size as ``copies``.

    Duplicates are combined map-side and the shuffle key is the whole record, so neither a very large file nor a
    heavily duplicated record causes skew.

    ``shown`` selects the output columns (all by default). String columns that are compared but not output are
    replaced by a 32-byte SHA-256 digest to reduce memory use and shuffle size.
    """
    shown = df.columns if shown is None else shown
    keys = [*_existing_columns(df, FILE_COLUMNS), *compared]
    if hashed_columns := [
        name for name in _string_columns(df, keys) if name not in shown
    ]:
        df = df.selectExpr(
            "*",
            f"{text.hash_cells([quoted(name) for name in hashed_columns])} AS _digest",
        )
        keys = [*(name for name in keys if name not in hashed_columns), "_digest"]
    pruned_df = df.drop(
        *(name for name in df.columns if name not in {"row_id", *keys, *shown})
    )
    if set(pruned_df.columns) == {"row_id", *keys}:
        deduped_df = pruned_df.groupBy(*keys).agg(
            *aliased_columns(row_id="min(row_id)", copies="count(*)")
        )
    else:
        deduped_df = first_per_key(pruned_df, keys, ["row_id"], copies="count(*)")
    return deduped_df.selectExpr(*map(quoted, shown), "copies")


def remove_duplicates(df: DataFrame, compared: Sequence[str] = FIELDS) -> DataFrame:
    """Deduplicate records within each file, keeping the lowest ``row_id``. Nulls compare as equal."""
    if "row_id" not in df.columns:
        return df.dropDuplicates([*_existing_columns(df, FILE_COLUMNS), *compared])
    return deduplicate_with_counts(df, compared).drop("copies")


_CELL_RULES: tuple[Rule, ...] = (
    normalize_nulls,
    strip_whitespace,
    normalize_whitespace,
)
_FIELD_RULES: tuple[Rule, ...] = (
    normalize_caps,
    normalize_boro,
    normalize_coords,
    infer_dates,
    parse_dates,
    infer_grades,
    clean_phone,
)
_ROW_RULES: tuple[Rule, ...] = (validate_types, drop_nulls, remove_duplicates)

RULES: tuple[Rule, ...] = (
    enforce_column_layout,
    *_CELL_RULES,
    *_FIELD_RULES,
    *_ROW_RULES,
)
RULE_NAMES = tuple(rule.__name__ for rule in RULES)


def _apply_rules(
    df: DataFrame, rules: Sequence[Rule], skip: Collection[str]
) -> DataFrame:
    return reduce(
        lambda acc, rule: acc if rule.__name__ in skip else rule(acc), rules, df
    )


def _get_cell_rules(skip: Collection[str]) -> tuple[Rule, ...]:
    return (
        _CELL_RULES
        if any(rule.__name__ in skip for rule in _CELL_RULES)
        else (tidy_cells,)
    )


def _validate_rule_names(skip: Collection[str]) -> None:
    unknown = set(skip) - set(RULE_NAMES)
    if unknown:
        raise ValueError(f"no such cleaning rule: {', '.join(sorted(unknown))}")


def _cast_to_cleaned_types(df: DataFrame) -> DataFrame:
    casts = {
        field.name: f"try_cast({field.name} AS {field.dataType.simpleString()})"
        for field in CLEANED_SCHEMA
        if field.name in df.columns and df.schema[field.name].dataType != field.dataType
    }
    return df.withColumns(column_map(**casts)) if casts else df


def clean(raw: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Apply the rules in order, except those named in ``skip``. The result always has the ``CLEANED_SCHEMA`` types."""
    _validate_rule_names(skip)
    rules = (enforce_column_layout, *_get_cell_rules(skip), *_FIELD_RULES, *_ROW_RULES)
    return _cast_to_cleaned_types(_apply_rules(raw, rules, skip))


def clean_and_tally(
    raw: DataFrame, skip: Collection[str] = (), post_aggregate: Rule = lambda df: df
) -> DataFrame:
    """Return the rows from ``clean`` with a null ``tally``, plus up to three summary rows per file.

    A summary row's ``tally`` is the raw row count for its ``verdict``: ``valid``, ``type`` (type error) or ``required``
    (valid types but a missing required field). Counting shares the deduplication aggregate, so the whole step takes
    one scan and one shuffle. String columns are packed into a single string for the shuffle, which is far cheaper to
    hash, buffer and transfer than separate columns. ``post_aggregate`` may filter or sort the rows by ``file_name``,
    ``verdict`` and ``tally`` before that string is unpacked.
    """
    _validate_rule_names(skip)
    normalized_df = _apply_rules(
        raw, (enforce_column_layout, *_get_cell_rules(skip), *_FIELD_RULES), skip
    )
    has_type_error = (
        "false" if validate_types.__name__ in skip else _has_type_error(normalized_df)
    )
    has_required_fields = (
        "true" if drop_nulls.__name__ in skip else all_not_null(REQUIRED_FIELDS)
    )
    # Emit each row once to be counted under its verdict. Valid rows are emitted again, with a null verdict, as data.
    verdicts_expr = f"CASE WHEN {has_type_error} THEN array('type') WHEN {has_required_fields} THEN array('valid', NULL) ELSE array('required') END"
    exploded_df = _cast_to_cleaned_types(
        normalized_df.selectExpr("*", f"explode({verdicts_expr}) AS verdict")
    )
    dedup_columns = (
        [*FIELDS, "row_id"] if remove_duplicates.__name__ in skip else FIELDS
    )
    packed_columns = (
        []
        if normalize_whitespace.__name__ in skip
        else _string_columns(exploded_df, _string_columns(normalized_df, FIELDS))
    )
    key_exprs = {name: name for name in dedup_columns if name not in packed_columns} | {
        "_line": text.join_collapsed(packed_columns)
    }
    unpack_exprs = {
        name: f"{text.get_collapsed_cell('_pieces', index)} AS {name}"
        for index, name in enumerate(packed_columns)
    }
    return (
        exploded_df.withColumns(
            column_map(
                **{
                    name: f"IF(verdict IS NULL, {expr}, NULL)"
                    for name, expr in key_exprs.items()
                }
            )
        )
        .groupBy("file_name", "verdict", *key_exprs)
        .agg(
            *aliased_columns(
                first_row="min(row_id)", tally="IF(verdict IS NULL, NULL, count(*))"
            )
        )
        .transform(post_aggregate)
        .selectExpr("*", f"{text.split_collapsed('_line')} AS _pieces")
        .selectExpr(
            "first_row AS row_id",
            "file_name",
            *(unpack_exprs.get(name, name) for name in FIELDS),
            "verdict",
            "tally",
        )
    )


def count_changes_per_field(raw: DataFrame) -> DataFrame:
    """Count non-null input values (``given``) and values the rules ``nulled`` or ``filled``, per file and field.

    No rows are dropped before counting. A spike in ``nulled`` indicates a source format change, which would
    otherwise go unnoticed because cleaning nulls the values without changing the row count.
    """
    not_null_flags = (
        "array(" + ", ".join(f"{name} IS NOT NULL" for name in FIELDS) + ")"
    )
    normalized_df = _apply_rules(
        enforce_column_layout(raw).selectExpr("*", f"{not_null_flags} AS before"),
        (tidy_cells, *_FIELD_RULES),
        (),
    )
    return (
        normalized_df.groupBy(
            "file_name", "before", *aliased_columns(after=not_null_flags)
        )
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr(
            "file_name",
            "n",
            f"inline(arrays_zip(array({literals(FIELDS)}), before, after)) AS (field, had, has)",
        )
        .groupBy("file_name", "field")
        .agg(
            *aliased_columns(
                row_count="sum(n)",
                given="sum(IF(had, n, 0))",
                nulled="sum(IF(had AND NOT has, n, 0))",
                filled="sum(IF(has AND NOT had, n, 0))",
            )
        )
    )


def explain_invalid(raw: DataFrame) -> DataFrame:
    """Annotate the raw rows with their validation errors, leaving the original values unchanged.

    ``bad_types`` and ``missing_required`` list field names. ``reason`` is ``type``, ``required``, or null
    for a valid row.
    """
    require_all_fields(raw)
    error_conditions = _type_error_conditions(raw)
    normalized_df = tidy_cells(
        raw.selectExpr("struct(*) AS _original", *_VALIDATED_FIELDS)
    )

    def concat_failed_fields(conditions: dict[str, str]) -> str:
        return (
            "concat_ws(',', "
            + ", ".join(
                f"IF({condition}, '{name}', NULL)"
                for name, condition in conditions.items()
            )
            + ")"
        )

    null_conditions = {name: f"{name} IS NULL" for name in REQUIRED_FIELDS}
    annotated_df = normalized_df.select(
        "_original.*",
        *aliased_columns(
            bad_types=concat_failed_fields(error_conditions),
            missing_required=concat_failed_fields(null_conditions),
        ),
    )
    return annotated_df.withColumns(
        column_map(
            reason="CASE WHEN bad_types != '' THEN 'type' WHEN missing_required != '' THEN 'required' END"
        )
    )
