"""String expressions for whitespace, null tokens, capitalisation and labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from platewatch.functions.sql import literal, literals

# Placeholders that the source uses for missing values, matched case-insensitively.
NULL_TOKENS = (
    "",
    "n/a",
    "na",
    "null",
    "none",
    "nil",
    "nan",
    "#n/a",
    "missing",
    "unknown",
    "-",
    "--",
    "?",
)

# Unicode White_Space and the separators U+001C to U+001F. Spark's built-in trim() removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN = "Unknown"
ROLLUP_LABEL = "(all)"

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Valid text whose only whitespace is internal spaces. Most values match, and matching is far cheaper than replacing.
# Java runs (?>x*) as one tight loop, while the equivalent x*+ makes several calls per character.
_TRIMMED_PATTERN = (
    r"[!-~](?>[ -~]*)(?:[^\p{IsWhite_Space}\x1c-\x1f\x{fffd}](?>[ -~]*))*+\z(?<! )"
)
# An ASCII word with no apostrophe, no leading lowercase letter and no uppercase after the first character.
_TITLE_CASE_WORD_PATTERN = "[(-Z](?>[a-z(-@]*)"

# Collapsed text contains no tabs or newlines, so they are safe to use as the delimiter and null marker.
_CELL_DELIMITER = "\t"
_NULL_CELL_MARKER = "\n"


def matches(text: str, pattern: str) -> str:
    """Check whether the text contains a match for a Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _squeeze_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, {literal(_WHITESPACE_PATTERN + '+')}, ' '))"


def _is_clean_text(text: str, lookahead: str = "") -> str:
    return (
        matches(text, rf"\A{lookahead}{_TRIMMED_PATTERN}")
        + f" AND NOT contains({text}, '  ')"
    )


def collapse(text: str) -> str:
    """Trim the text and collapse each internal run of whitespace to a single space."""
    return f"IF({_is_clean_text(text)}, {text}, {_squeeze_whitespace(text)})"


def are_collapsed(columns: Sequence[str]) -> str:
    """Return true only if ``collapse`` would leave every column unchanged, using a single regex match.

    Values are joined with spaces, so a padded or empty value produces two consecutive spaces.
    """
    return _is_clean_text(f"concat_ws(' ', '|', {', '.join(columns)}, '|')")


def join_collapsed(columns: Sequence[str]) -> str:
    """Serialize columns into one delimited string that uniquely identifies their values. Apply ``collapse`` first."""
    encoded_columns = (
        f"coalesce({column}, {literal(_NULL_CELL_MARKER)})" for column in columns
    )
    return f"concat_ws({', '.join([literal(_CELL_DELIMITER), *encoded_columns])})"


def split_collapsed(line: str) -> str:
    """Split the output of ``join_collapsed`` into an array for ``get_collapsed_cell``."""
    return f"split({line}, {literal(_CELL_DELIMITER)})"


def get_collapsed_cell(array_expr: str, index: int) -> str:
    """Return the value at a zero-based index of a ``split_collapsed`` array, restoring nulls."""
    return f"nullif(get({array_expr}, {index}), {literal(_NULL_CELL_MARKER)})"


def _build_token_pattern(tokens: Sequence[str]) -> str:
    return "(?i:" + "|".join(map(re.escape, tokens)) + ")"


def is_null_token(text: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Check whether the entire text is a null token, ignoring case and surrounding whitespace."""
    return matches(
        text,
        rf"\A{_WHITESPACE_PATTERN}*+{_build_token_pattern(tokens)}{_WHITESPACE_PATTERN}*+\z",
    )


def null_if_token(text: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace null tokens with null and leave other text unchanged."""
    return f"IF({is_null_token(text, tokens)}, NULL, {text})"


def normalize_text(text: str, is_collapsed: str = "false") -> str:
    """Combine ``collapse`` and ``null_if_token``, using a single regex match for values that are already clean.

    That match is also skipped when the ``is_collapsed`` predicate guarantees that whitespace is already collapsed.
    """
    max_len = max(map(len, NULL_TOKENS))
    is_known_clean = f"{is_collapsed} AND (octet_length({text}) > {max_len} OR lower({text}) NOT IN ({literals(NULL_TOKENS)}))"
    is_clean = _is_clean_text(
        text,
        lookahead=rf"(?=[0-9]|[ -~]{{{max_len + 1}}}|(?!{_build_token_pattern(NULL_TOKENS)}\z))",
    )
    return f"CASE WHEN {is_known_clean} OR {is_clean} THEN {text} WHEN NOT {is_null_token(text)} THEN {_squeeze_whitespace(text)} END"


def title_case(text: str) -> str:
    """Capitalise each word and each part after an apostrophe, except a trailing ``'s``: ``O'Varn's Re-opened Bar``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted after those apostrophes.
    It is marked with a tab, which collapsed text never contains. ``initcap`` is slow, so title-cased text skips it.
    """
    marker = "\t "
    apostrophe_pattern = literal(r"'(?!s(?: |\z))")
    lowercased = f"lower({collapse(text)})"
    with_markers = (
        f"regexp_replace({lowercased}, {apostrophe_pattern}, {literal('$0' + marker)})"
    )
    has_apostrophe = "contains({}, {})".format(text, literal("'"))
    is_title_case = matches(
        text, rf"\A{_TITLE_CASE_WORD_PATTERN}(?: {_TITLE_CASE_WORD_PATTERN})*+\z"
    )
    return f"""CASE
        WHEN {is_title_case} THEN {text}
        WHEN {has_apostrophe} THEN replace(initcap({with_markers}), {literal(marker)}, '')
        ELSE initcap({lowercased})
    END"""


def hash_cells(columns: Sequence[str]) -> str:
    """Return the columns' binary SHA-256 hash. Length prefixes mark boundaries and distinguish null from empty."""
    lengths = (
        f"CAST(coalesce(octet_length({column}), -1) AS STRING)" for column in columns
    )
    return f"unhex(sha2(concat_ws(',', {', '.join([*lengths, *columns])}), 256))"


def digits(text: str) -> str:
    """Remove all characters except Unicode decimal digits."""
    non_digit_pattern = literal(r"\P{Nd}+")
    return f"regexp_replace({text}, {non_digit_pattern}, '')"


def trim_to_null(text: str) -> str:
    """Trim surrounding spaces and return null if the result is empty."""
    return f"nullif(trim({text}), '')"


def label(text: str, default: str = UNKNOWN) -> str:
    """Trim text for display in reports, using ``default`` for null or blank values."""
    return f"coalesce({trim_to_null(text)}, {literal(default)})"


def fill_rollup_label(dimension: str) -> str:
    """Label a rollup's total rows with ``ROLLUP_LABEL``. The dimension must be non-null before the rollup."""
    return f"coalesce({dimension}, {literal(ROLLUP_LABEL)})"


def short_label(text: str, length: int) -> str:
    """Build a chart axis label from the first ``length`` characters and an ellipsis."""
    return f"concat(left({text}, {length}), '…')"
