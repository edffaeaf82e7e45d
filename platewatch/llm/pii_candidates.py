"""SQL expressions that generate candidate PII spans and extract their format and context features.

Every pattern runs in linear time and constant stack space on any input: quantifiers are possessive or bounded, and a
lookbehind prevents a failed match from being retried within the same run of characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from platewatch.functions.sql import literal
from platewatch.llm.array_sql import let, prefix_scan

# Context keywords for each PII type, in English, German, French and Spanish. Key order sets how spans sort by type.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|adresse",
    "card": "card|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|call|tel|fax|mobile|cell|whatsapp|telefon|handy|téléphone|tél|teléfono|móvil",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security|taxpayer",
    "secret": "token|secret|password|passwd|pwd|key|apikey|bearer|passwort|mot de passe|contraseña",
    "birthdate": "born|birth|birthday|dob|geboren|naissance|née? le|nacimiento|nacid[oa]",
}
PII_TYPES = tuple(CONTEXT_KEYWORDS)
# Keywords indicating that the following number or code is not PII.
NEGATIVE_KEYWORDS = "order|invoice|isbn|sku|serial|tracking|ticket|ref|version|build|commit|sha|md5|checksum|total|price|id"

_CONTEXT_CHARS = 28


def _matches(pattern: str) -> str:
    return f"(value RLIKE {literal(pattern)})"


def _extract_digits(value: str = "value") -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _passes_luhn(min_digits: int) -> str:
    weight_lambda = "(digit, place) -> IF(place % 2 = 0, INT(digit), (2 * INT(digit)) % 10 + INT(digit) DIV 5)"
    checksum = f"aggregate(transform(split(reverse(digits), ''), {weight_lambda}), 0L, (total, term) -> total + term)"
    return let(
        f"IF(length(digits) >= {min_digits} AND length(digits) <= 19, {checksum} % 10 = 0, false)",
        digits=_extract_digits(),
    )


_VALID_OCTETS = "forall(split(value, '[.]'), part -> part RLIKE '^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$')"
_IBAN_CHECKSUM = let(
    "aggregate(split(substring(compact, 5) || left(compact, 4), ''), 0, "
    "(rest, symbol) -> (rest * IF(symbol < 'A', 10, 100) + INT(conv(symbol, 36, 10))) % 97) = 1",
    compact="replace(value, ' ', '')",
)
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates a candidate for each leftmost non-overlapping match of ``pattern``.

    ``well_formed`` is a stricter SQL predicate on the matched ``value``. Well-formed matches from a ``base`` generator
    are treated as PII regardless of the model's score.
    """

    kind: str
    pattern: str
    well_formed: str
    base: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _VALID_OCTETS, True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn(14), True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_extract_digits()} RLIKE '^[0-9]{{10,15}}$'",
        True,
    ),
    # Internationalized email addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.])[\w.]++{_AT}[\w-]++(?:(?:{_DOT}|\.)[a-z]{{2,}}+)++",
        _matches(r"[\[(]| dot "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        _matches(r"^(\w+:){7}\w+$|^\w{4}(:\w+)*::"),
    ),
    # Numbers adjacent to other numbers, which the greedy base patterns consume as a single match.
    CandidateGenerator(
        "card",
        r"(?<!\d)\d{4}(?:\d{9,15}+|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}+)(?!\d)",
        _passes_luhn(13),
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)"
        r"(?:\d{3,4}[ .-]?\d{3,4}|\d\d(?:[ .]\d\d){3})(?!\d)",
        _matches(r"^[+(]|^\d{3}([.-])\d{3}\1\d{4}$|^0\d([ .]\d\d){4}$"),
    ),
    CandidateGenerator(
        "iban",
        r"(?<![A-Z])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d{1,3})?",
        _IBAN_CHECKSUM,
    ),
    CandidateGenerator(
        "ssn",
        r"(?<!\d)\d{3}[ -]?\d\d[ -]?\d{4}(?!\d)",
        _matches(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    # Long alphanumeric tokens, and the values of key-value assignments.
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}",
        _matches("^(AKIA|AIza|gh[pousr]_|xox[abp]-|sk[-_])"),
    ),
    CandidateGenerator(
        "secret", r"""(?<=[:=][ "']{0,2})[^\s"':=]{6,}+""", _matches(r"[\d!#$%&*?]")
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<!\d)(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)(?!\d)",
        _matches(r"(19|20)\d\d"),
    ),
)

# Texts that do not match this pattern cannot match any generator.
PREFILTER_PATTERN = r"[0-9@:=\[(]| dot | at [\w-]++\.[a-z]"


def _preceded_by(keywords: str) -> str:
    """Build a SQL predicate for a keyword appearing shortly before the span, with no long number in between."""
    return (
        "(before RLIKE "
        + literal(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})(?!.*\d{{4}})")
        + ")"
    )


def _count_chars(char_class: str) -> str:
    return f"length(regexp_replace(value, {literal(f'[^{char_class}]+')}, ''))"


def _build_features(generator: CandidateGenerator) -> list[str]:
    format_features = [
        "well_formed",
        "length(value)",
        *(
            f"{_count_chars(char_class)} / length(value)"
            for char_class in ("0-9", "a-z", "A-Z")
        ),
        *map(_count_chars, ("0-9", " ", ".", "-")),
    ]
    context_features = [
        _preceded_by(CONTEXT_KEYWORDS[generator.kind]),
        _preceded_by(NEGATIVE_KEYWORDS),
        "(before RLIKE " + literal(r"(\w|\d[.,/-]|[$€£/])\z") + ")",
        "(after RLIKE "
        + literal(r"^(\w|[.,/-]\d| ?(€|EUR|USD|km|kg|bytes)(?!\w))")
        + ")",
    ]
    return [
        *format_features,
        *context_features,
        *(str(int(other is generator)) for other in GENERATORS),
    ]


N_FEATURES = len(_build_features(GENERATORS[0]))


def _extract_matches(generator: CandidateGenerator, text_expr: str) -> str:
    """Build SQL for one generator's candidates.

    Spark does not return match offsets, so they are computed as a prefix sum of match and gap lengths.
    """
    pattern = literal(generator.pattern)
    features = ", ".join(f"DOUBLE({feature})" for feature in _build_features(generator))
    candidate_expr = let(
        f"""named_struct('start', stops[i] - length(value), 'kind', {PII_TYPES.index(generator.kind)}, 'stop', stops[i],
            'base', {generator.base} AND well_formed, 'features', array({features}))""",
        before=f"right(gaps[i], {_CONTEXT_CHARS})",
        after=f"left(gaps[i + 1], {_CONTEXT_CHARS})",
        well_formed=generator.well_formed,
    )
    return let(
        f"transform(found, (value, i) -> {candidate_expr})",
        found=f"regexp_extract_all({text_expr}, {pattern}, 0)",
        gaps=f"IF(size(found) > 0, split({text_expr}, {pattern}), NULL)",
        stops=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
        ),
    )


def generate_candidates(text_expr: str) -> str:
    """Build SQL for all candidates: ``start``, ``kind`` (index into ``PII_TYPES``), ``stop``, ``base``, ``features``."""
    candidate_arrays = ", ".join(
        _extract_matches(generator, text_expr) for generator in GENERATORS
    )
    return f"IF({text_expr} RLIKE {literal(PREFILTER_PATTERN)}, concat({candidate_arrays}), array())"
