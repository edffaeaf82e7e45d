"""Example-based tests for each cleaning rule. Names and phone numbers are synthetic."""

from __future__ import annotations

import sys
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from platewatch.functions import text
from platewatch.functions.numbers import compare_means, rounded_ratio
from platewatch.operators import cleaning, coercion
from platewatch.schemas import CLEANED_SCHEMA, FIELDS
from platewatch.sources.tables import read_table
from tests.samples import make_df, table, collect_sorted_rows


def check(spark, rule, columns: str, examples: list[tuple]) -> None:
    """Assert that ``rule`` maps each example's input row to its expected row. Scalars are single-column rows."""
    input_rows, expected = (
        [row if isinstance(row, tuple) else (row,) for row in rows]
        for rows in zip(*examples, strict=True)
    )
    schema = ", ".join(f"{name} string" for name in columns.split())
    assert (
        list(map(tuple, rule(make_df(spark, schema, input_rows)).collect())) == expected
    )


def raw(spark, *overrides: dict):
    rows = [
        {"row_id": row_id, "file_name": "a.csv", "camis": "1", "dba": "x", **override}
        for row_id, override in enumerate(overrides)
    ]
    return table(spark, "raw_inspections", rows)


def test_layout_adds_orders_and_drops_columns(spark):
    result = cleaning.enforce_column_layout(
        make_df(
            spark,
            "extra string, dba string, row_id long, camis string",
            [("?", "x", 7, "1")],
        )
    )
    assert result.columns == ["row_id", *FIELDS]
    assert collect_sorted_rows(result) == [(7, "1", "x", *[None] * 25)]


def test_null_tokens_match_whole_values_only(spark):
    null_tokens = [
        " N/A ",
        "",
        "\N{NO-BREAK SPACE}",
        "UNKNOWN\n",
        "--",
        "?",
        "#n/a",
        "NaN",
    ]
    unchanged = [" x ", "n.a.", "---", "Unknown Diner", "n a", None]
    check(
        spark,
        cleaning.normalize_nulls,
        "dba",
        [(value, None) for value in null_tokens]
        + [(value, value) for value in unchanged],
    )
    check(
        spark,
        lambda df: cleaning.normalize_nulls(df, extra_tokens=["<na>"]),
        "dba",
        [("<NA>", None), ("na>", "na>")],
    )


def test_whitespace_rules_match_python(spark):
    spaces = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
    ]
    assert sorted(text.WHITE_SPACE) == spaces
    values = [f"{space}a{space}{space}b {space}" for space in spaces] + [
        *spaces,
        "",
        "a b",
        "a\N{ZERO WIDTH SPACE}",
        "na",
        " Nil\t",
    ]
    check(
        spark,
        cleaning.strip_whitespace,
        "dba",
        [(value, value.strip()) for value in values],
    )
    check(
        spark,
        cleaning.normalize_whitespace,
        "dba",
        [(value, " ".join(value.split())) for value in values],
    )
    normalized = [
        None if value.strip().lower() in text.NULL_TOKENS else " ".join(value.split())
        for value in values
    ]
    check(spark, cleaning.tidy_cells, "dba", list(zip(values, normalized, strict=True)))


def test_column_names_are_stripped(spark):
    result = cleaning.strip_whitespace(make_df(spark, "` dba\t` string", [(" x ",)]))
    assert (result.columns, collect_sorted_rows(result)) == (["dba"], [("x",)])


def test_normalizes_capitalization(spark):
    examples = {
        "BAKER'S": "Baker's",
        "o'varn's  BAR": "O'Varn's Bar",
        "DON'T": "Don'T",
        "RE-INSPECTION": "Re-inspection",
        "(BAR)": "(bar)",
        "L'ÉTÉ": "L'Été",
        "S'": "S'",
        "'S": "'s",
        "A'S'S": "A'S's",
        "a''b": "A''B",
        "A' B": "A' B",
        "O'SHEA": "O'Shea",
        "JO’S 1ST": "Jo’s 1st",
        "ΟΔΟΣ": "Οδος",
        "ßa ǆa": "Ssa ǅa",
        "\t": "",
        None: None,
    }
    check(spark, cleaning.normalize_caps, "dba", list(examples.items()))
    check(spark, cleaning.normalize_caps, "action", [("LEFT AS IS", "LEFT AS IS")])


def test_placeholder_borough_becomes_null(spark):
    check(
        spark,
        cleaning.normalize_boro,
        "boro",
        [("0", None), ("00", "00"), (" 0 ", " 0 ")],
    )


def test_zero_coordinates_and_their_location_become_null(spark):
    examples = [
        (("0", "-73.9", "P"), (None, -73.9, None)),
        ((None, "-0", "P"), (None, None, None)),
        ((" 40.7\t", "-7.39e1", "P"), (40.7, -73.9, "P")),
        (("40.7d", "NaN", "P"), (None, None, "P")),
    ]
    check(spark, cleaning.normalize_coords, "latitude longitude location", examples)
    check(spark, cleaning.normalize_coords, "latitude", [("0", "0")])


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid_dates = [
        "2024-03-04",
        "2024-03-04T23:59:59.999",
        "2024-03-04 14:30:00",
        "3/4/2024",
        "03/04/2024",
        "March 4, 2024",
        "MARCH 04, 2024",
    ]
    invalid_dates = [
        "2024-02-30",
        "2024-3-4",
        "2024",
        "2024-03-04x",
        "2024-03-04T24:00:00",
        "13/4/2024",
        "3/4/24",
        "Mar 4, 2024",
        "0000-01-01",
    ]
    check(
        spark,
        cleaning.parse_dates,
        "record_date",
        [(v, date(2024, 3, 4)) for v in valid_dates]
        + [(v, None) for v in invalid_dates],
    )


def test_infers_missing_dates_but_not_unparseable_dates(spark):
    day = date(2024, 3, 1)
    examples = [
        (("2024-03-01", None), (day, day)),
        ((None, "3/1/2024"), (day, day)),
        (("junk", "2024-03-01"), (None, day)),
    ]
    check(
        spark,
        lambda df: cleaning.parse_dates(cleaning.infer_dates(df)),
        "inspection_date grade_date",
        examples,
    )


def test_infers_missing_grades_from_score_ranges(spark):
    grade_by_score = {
        "0": "A",
        "13": "A",
        "14": "B",
        "27": "B",
        " 28 ": "C",
        "2e1": "B",
        "-1": None,
        "13.5": None,
        "27.5": None,
        "9d": None,
    }
    check(
        spark,
        cleaning.infer_grades,
        "score grade",
        [((s, None), (s, g)) for s, g in grade_by_score.items()]
        + [(("0", "Z"), ("0", "Z"))],
    )


def test_normalizes_phone_numbers(spark):
    examples = [
        ("(290) 555-0100", "2905550100"),
        ("1-290-555-0100", None),
        ("555-0100", None),
        ("２９０.５５５.０１００", "２９０５５５０１００"),
    ]
    check(spark, cleaning.clean_phone, "phone", examples)


def test_rejects_rows_for_invalid_types_before_missing_fields(spark):
    raw_df = raw(
        spark,
        *({"score": "12.5"}, {"bin": "1e3", "record_date": "junk", "phone": "x"}),
        *(
            {"zipcode": "2100A"},
            {"grade": "AB", "score": "1d", "dba": None},
            {"dba": " n/a"},
        ),
    )
    assert collect_sorted_rows(cleaning.clean(raw_df), "row_id") == [(0,), (1,)]
    counts_df = cleaning.clean_and_tally(raw_df).filter("tally IS NOT NULL")
    assert collect_sorted_rows(counts_df, "verdict", "tally") == [
        ("required", 1),
        ("type", 2),
        ("valid", 2),
    ]
    for skip in (
        [],
        ["validate_types", "remove_duplicates"],
        ["drop_nulls", "parse_dates"],
    ):
        cleaned_df = cleaning.clean(raw_df, skip)
        assert collect_sorted_rows(
            cleaning.clean_and_tally(raw_df, skip).filter("tally IS NULL"),
            *cleaned_df.columns,
        ) == collect_sorted_rows(cleaned_df)
    assert collect_sorted_rows(
        cleaning.explain_invalid(raw_df).filter("reason IS NOT NULL"),
        "row_id",
        "dba",
        "reason",
        "bad_types",
        "missing_required",
    ) == [
        (2, "x", "type", "zipcode", ""),
        (3, None, "type", "score,grade", "dba"),
        (4, " n/a", "required", "", "dba"),
    ]


def test_validation_raises_on_missing_columns(spark):
    for step in (cleaning.validate_types, cleaning.explain_invalid):
        with pytest.raises(ValueError, match="nta"):
            step(raw(spark, {}).drop("nta"))


def test_drops_only_all_null_rows_when_required_columns_are_absent(spark):
    df = make_df(
        spark, "row_id long, boro string, nta string", [(1, None, None), (2, None, "N")]
    )
    assert collect_sorted_rows(cleaning.drop_nulls(df), "row_id") == [(2,)]


def test_deduplicates_per_file_after_cleaning(spark):
    raw_df = raw(
        spark,
        {"score": "12"},
        {"score": "12.0", "dba": " X"},
        {"score": "12", "file_name": "b.csv"},
        {"score": "13"},
    )
    assert collect_sorted_rows(cleaning.clean(raw_df), "row_id") == [(0,), (2,), (3,)]
    assert collect_sorted_rows(
        cleaning.deduplicate_with_counts(raw_df, ["camis"]), "row_id", "score", "copies"
    ) == [(0, "12", 3), (2, "12", 1)]
    assert cleaning.clean(raw_df.drop("row_id", "file_name")).count() == 2


def test_deduplication_key_includes_columns_omitted_from_output(spark):
    values = [None, "", ",", "a", "A", "a ", "a,", ",a", "-1", "1,a"]
    records = [
        {"action": action, "nta": nta, "bin": bin_}
        for action, nta, bin_ in product(values, repeat=3)
    ]
    counts_df = cleaning.deduplicate_with_counts(
        raw(spark, *records, *records), shown=["row_id", "camis"]
    )
    assert collect_sorted_rows(counts_df) == [
        (row_id, "1", 2) for row_id in range(len(records))
    ]


def test_clean_matches_rules_applied_sequentially(spark, awkward_dir):
    expected_df = raw_df = read_table(spark, awkward_dir, "raw_inspections")
    for rule in cleaning.RULES:
        expected_df = expected_df.transform(rule)
    assert len(cleaning.RULES) == 14
    assert (
        collect_sorted_rows(cleaning.clean(raw_df))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_tidy_cells_normalizes_each_column_independently(spark):
    values = [
        None,
        "",
        " ",
        "a",
        " a",
        "a ",
        "a  b",
        "a\tb",
        "5 °C",
        "°\N{EM SPACE}C",
        "NaN",
        "un\N{KELVIN SIGN}nown",
    ]

    def normalize(value):
        normalized = " ".join((value or "").split())
        return (
            None
            if normalized.isascii() and normalized.lower() in text.NULL_TOKENS
            else normalized
        )

    examples = [(row, tuple(map(normalize, row))) for row in product(values, repeat=3)]
    check(spark, cleaning.tidy_cells, "dba boro street", examples)


def test_validate_types_rejects_empty_and_malformed_numbers(spark):
    raw_df = raw(
        spark,
        {"bin": "12"},
        {"bin": ""},
        {"bin": "1 2"},
        {"bin": "-1.5"},
        {"bin": "１２"},
    )
    assert collect_sorted_rows(cleaning.validate_types(raw_df), "row_id") == [
        (0,),
        (3,),
    ]


@pytest.mark.parametrize(
    "skip",
    [
        [],
        ["normalize_nulls"],
        ["normalize_nulls", "strip_whitespace", "normalize_whitespace"],
    ],
)
def test_record_serialization_preserves_field_boundaries(spark, skip):
    values = [None, "", "a", "\n", "a\t", "\ta"]
    raw_df = raw(
        spark,
        *(
            {"nta": nta, "location": location}
            for nta, location in product(values, values * 2)
        ),
    )
    cleaned_df = cleaning.clean(raw_df, skip)
    assert collect_sorted_rows(
        cleaning.clean_and_tally(raw_df, skip).filter("tally IS NULL"),
        *cleaned_df.columns,
    ) == collect_sorted_rows(cleaned_df)


def test_rules_can_be_skipped(spark):
    raw_df = raw(
        spark,
        {"dba": "A  B", "boro": "n/a", "zipcode": "x"},
        {"dba": "A  B", "boro": "n/a", "zipcode": "x"},
    )
    skip = ["normalize_caps", "normalize_nulls", "validate_types", "remove_duplicates"]
    assert (
        collect_sorted_rows(cleaning.clean(raw_df, skip), "dba", "boro")
        == [("A B", "n/a")] * 2
    )
    assert cleaning.clean(raw_df, cleaning.RULE_NAMES).dtypes == [
        (field.name, field.dataType.simpleString()) for field in CLEANED_SCHEMA
    ]
    with pytest.raises(ValueError, match="no such"):
        cleaning.clean(raw_df, ["normalise_caps"])


def test_score_coercion_uses_exact_decimal_value(spark):
    scores = {
        "12.0": (12, None),
        " 2e1 ": (20, None),
        "1200e-2": (12, None),
        "-32768": (-32768, None),
        "0e999999999999": (0, None),
        "12d": (None, None),
        "": (None, None),
        "32768": (None, "score_range"),
        "1e400": (None, "score_range"),
        "13.5": (None, "score_fraction"),
        "40000.5": (None, "score_fraction"),
        "1e-400": (None, "score_fraction"),
        "12." + "0" * 60 + "1": (None, "score_fraction"),
    }
    examples = [((score, None, None), expected) for score, expected in scores.items()]
    check(
        spark,
        lambda df: coercion.to_storage_types(df).select("score", "reject_reason"),
        "score latitude longitude",
        examples,
    )


def test_coordinate_coercion_uses_exact_decimal_value(spark):
    values = {
        "40.12345675": "40.1234568",
        "-40.12345675": "-40.1234568",
        "40.12345674" + "9" * 50: "40.1234567",
        "0": "0",
        "0e99": "0",
        "4.07e1": "40.7",
        "1e-999999999": "0",
        "999.99999994": "999.9999999",
        "999.99999995": None,
        "1e999999999": None,
        "40,7": None,
    }
    examples = [
        ((None, latitude, None), expected and Decimal(expected))
        for latitude, expected in values.items()
    ]
    check(
        spark,
        lambda df: coercion.to_storage_types(df).select("latitude"),
        "score latitude longitude",
        examples,
    )


def test_means_are_rounded_and_compared_exactly(spark):
    ratios = [
        rounded_ratio(*pair)
        for pair in (("287", "20"), ("-287", "20"), ("1", "3"), ("1", "0"))
    ]
    comparisons = [
        compare_means("1", "3", "2", "6"),
        compare_means(str(10**18 + 1), str(10**18), "1", "1"),
    ]
    assert collect_sorted_rows(spark.range(1), *ratios, *comparisons) == [
        (14.4, -14.4, 0.3, None, 0, 1)
    ]
