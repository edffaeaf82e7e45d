"""Synthetic text snippets with labelled spans for training the default PII model. None of the data is real."""

from __future__ import annotations

import json
import random
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Template placeholders. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "^": "1234578",
    "~": string.ascii_lowercase,
    "`": string.ascii_uppercase + string.digits,
    "%": string.hexdigits[:16],
    "|": string.hexdigits[:16].upper(),
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = (
    "",
    "",
    "see",
    "und dann",
    "voici",
    "como",
    "it was",
    "note:",
    "result =",
)
_NEGATIVE_PREFIXES = (
    "order",
    "Invoice no.",
    "ISBN",
    "serial:",
    "tracking",
    "ticket #",
    "version",
    "commit",
    "sha =",
    "total",
)
_PII_PREFIXES = {
    "email": ("email:", "write to", "Kontakt", "correo"),
    "ip": ("IP", "host", "client address"),
    "card": ("card", "Visa:", "credit card number", "tarjeta"),
    "phone": ("call", "Phone:", "Tel.", "fax", "call me at", "téléphone :"),
    "iban": ("IBAN", "account:", "Konto"),
    "ssn": ("SSN", "ssn:", "social security number"),
    "secret": ("token =", "api_key:", "SECRET =", "password:", "Passwort:"),
    "birthdate": ("born", "DOB:", "date of birth", "geboren am", "née le"),
}
_CARD_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
    "###############",
)

# Formats that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "é~~~.##@~~~~.~~~",
        "~~~ñ~~@~~~~~.~~",
        "~~~~ [at] ~~~~ [dot] com",
        "~~~(at)~~~~.org",
        "~~ at ~~~ dot net",
    ),
    "ip": ("2%%%:%%%:%%%%:%%:%%%%:%%%%:%:%%%%", "2%%%:%%%::%%:%%%%", "fe80::%%%%"),
    "card": _CARD_TEMPLATES,
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "+# (###) ###-####",
        "+## ### ######",
    ),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ```` #### #### #### ##",
    ),
    "ssn": ("^##-^#-^###",),
    "secret": (
        "AKIA#```````````````",
        "ghp_#***********************************",
        "sk-#***************************",
    ),
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~ at ~~~~~.com",),
    "card": _CARD_TEMPLATES,
    "phone": (
        "##########",
        "### ### ####",
        "0### #######",
        "0##/#######",
        "### ### ###",
    ),
    "iban": ("DE## #### #### #### #### ##", "ES######################"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "#" + "%" * 31,
        "#" + "%" * 39,
        "#" + "|" * 39,
        "#" + "%" * 63,
        "#" + "*" * 27,
        "~~~~~##",
        "*****#!**",
    ),
    "birthdate": ("1#/0^/19##", "19##-0^-1#", "2^.0^.200#"),
}
# Formats that are never PII.
_NON_PII_TEMPLATES = (
    *(
        "##",
        "####",
        "#.#",
        "## ###",
        "###.##",
        "19##-20##",
        "##:##:##",
        "^##.9##.###.###",
        "#.#########",
    ),
    *(
        "978-#-###-#####-#",
        "#### ## ### #",
        "$#########",
        "########## bytes",
        "~~########~",
        "~~~~~~~~",
        "~~~::~~~",
    ),
    *("https://~~~~.org/~~~~/####/~~~~-~~~~~-~~~", "~~~~~~~~~_~~~~~~~_~~~~#"),
)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_iban(value: str) -> bool:
    return (
        int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        % 97
        == 1
    )


_CHECKSUM_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "card": _passes_luhn,
    "iban": _passes_iban,
}


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)


def _generate_value(pii_type: str, unambiguous: bool, rng: random.Random) -> str:
    """Generate a value of ``pii_type``. Its checksum, if the type has one, is valid if and only if ``unambiguous``."""
    template = rng.choice(
        (_UNAMBIGUOUS_TEMPLATES if unambiguous else _AMBIGUOUS_TEMPLATES)[pii_type]
    )
    while True:
        value = _fill_template(template, rng)
        candidates = (
            [f"{value[:2]}{check_digits:02}{value[4:]}" for check_digits in range(97)]
            if template[2:4] == "00"
            else [value]
        )
        for candidate in candidates:
            if (
                pii_type not in _CHECKSUM_VALIDATORS
                or _CHECKSUM_VALIDATORS[pii_type](candidate) == unambiguous
            ):
                return candidate


def _generate_example(rng: random.Random) -> dict:
    case = rng.choices(
        ("evident", "announced", "unannounced", "harmless"), (3, 3, 3, 2)
    )[0]
    pii_type = rng.choice(
        list(_UNAMBIGUOUS_TEMPLATES if case == "evident" else _AMBIGUOUS_TEMPLATES)
    )
    value = (
        _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        if case == "harmless"
        else _generate_value(pii_type, case == "evident", rng)
    )
    prefixes = {
        "evident": _NEUTRAL_PREFIXES + _PII_PREFIXES[pii_type],
        "announced": _PII_PREFIXES[pii_type],
        "unannounced": _NEUTRAL_PREFIXES + _NEGATIVE_PREFIXES + _PII_PREFIXES["ip"],
        "harmless": _NEUTRAL_PREFIXES
        + _NEGATIVE_PREFIXES
        + _PII_PREFIXES["card"]
        + _PII_PREFIXES["ip"],
    }[case]
    quote = rng.choice(("", "", "", '"'))
    before = (
        f"{_fill_template('~~~~ ~~ ~~~~~', rng)} {rng.choice(prefixes)}".rstrip()
        + f" {quote}"
    )
    after = quote + rng.choice(("", ".", ", and", " then", "!", "\n", ")"))
    span = {"kind": pii_type, "start": len(before), "stop": len(before) + len(value)}
    return {
        "text": before + value + after,
        "spans": [span] if case in ("evident", "announced") else [],
    }


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` with labelled PII ``spans`` (``kind``, ``start``, ``stop``)."""
    rng = random.Random(seed)
    examples_json = lit(json.dumps([_generate_example(rng) for _ in range(n_examples)]))
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, stop: int>>>>"
    return spark.range(0, 1, 1, 1).select(inline(from_json(examples_json, schema)))
