"""Synthetic labelled sentences for training an initial model when no real labels exist.

Each sentence embeds a value format in a context. Placeholders are filled at random: ``#`` with a
digit, ``~`` a lowercase letter, ``^`` an uppercase letter, ``%`` a hex digit, ``*`` any of these.
"""

import string
from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}

# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": ("~~é~.~~~@~~~~~.~~", "~~~~##@~~~~.~~~.com", "~~~~ [at] ~~~~~ [dot] org"),
    "ip": ("2%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%", "fe80::%%%%:%%%:%%%%"),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "1.###.###.####",
        "0# ## ## ## ##",
        "+##/###/######",
    ),
    # Card networks publish these numbers for testing. Their check digits are valid.
    "card": (
        "4111111111111111",
        "5555 5555 5555 4444",
        "4012.8888.8888.1881",
        "378282246310005",
    ),
    "account": ("^^## #### #### #### #### ##", "^^## ^^^^ #### #### ####"),
    "national_id": ("###-##-####",),
    "secret": ("sk-#" + "*" * 31, "ghp_#" + "*" * 35, "AKIA^^#^^^^#^^^^^^^^"),
}

# The subset of those formats also used for order numbers and similar identifiers.
_SERIAL_LIKE_FORMATS = ("###-###-####", "1.###.###.####", "###-##-####")

# Formats that are PII only when preceded by a PII keyword.
_AMBIGUOUS_FORMATS = {
    "email": ("~~~~~ at ~~~~~~ dot com", "~~~~~ @ ~~~~~.net"),
    "ip": ("%%:%%:%%:%%:%%:%%",),
    "card": ("#" * 16, "#" * 15, "#### #### #### ####", "4###-####-####-####"),
    "phone": ("#" * 10, "### ####", "0### ######", "### ### ####"),
    "account": ("^^" + "#" * 20, "^^##^^^^" + "#" * 10),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": (
        "#" + "%" * 31,
        "#" + "%" * 39,
        "#" + "%" * 63,
        "#" + "*" * 19,
        "#" + "*" * 42 + "=",
    ),
}

_NON_PII_FORMATS = (
    "20##-0#-1#",
    "1#/0#/19##",
    "1#:3#:0#",
    "#.#.####.##",
    "# ### ###",
    "##.#######",
    "19##-20##",
    "978-#-###-#####-#",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~~~~/~~~~~~/20##/~~~~~-~~~~",
    "~~~~~@latest",
    "~~~~ @ ~~~~~",
)

_PII_CONTEXTS = {
    "email": ("E-mail: {}", "contact ~~~ {} ~~~", "Write to {}."),
    "ip": ("IP address {}", "client={} ~~~", "from host {}."),
    "card": ("Card number: {}", "paid by Visa {} ~~~", "Kreditkarte {}."),
    "phone": ("Phone: {}", "call me on {} ~~~", "Tél. {}."),
    "account": ("IBAN: {}", "to account no. {} ~~~", "Konto {}."),
    "national_id": ("SSN: {}", "social security number {} ~~~", "tax id {}."),
    "secret": (
        '~~~ token = "{}" ~~~',
        "API_KEY={}",
        "Bearer {} ~~~",
        "the password is {}.",
    ),
}
_NEUTRAL_CONTEXTS = ("{}", "~~~~ ~~ {} ~~~~~ ~~~", "~~~~~~, ~~~ {}.", '~~~~~ = "{}"')
_TRAILING_NUMBER_CONTEXTS = ("{} ###.#.# ~~~", "~~~ {} ##.###", "{} ##### ~~~~~")
_NON_PII_CONTEXTS = (
    "Order no. {} ~~~",
    "invoice: {}",
    "commit {} ~~~~",
    'sha256 = "{}"',
    "~~~ {} units",
)


def generate_synthetic_examples(spark: SparkSession, copies: int = 6) -> DataFrame:
    """Generate ``copies`` sentences per context and format, as ``text`` with its PII ``spans``."""
    templates = F.split(F.lit("\n".join(map("\t".join, _templates()))), "\n")
    rows = spark.range(0, copies, 1, 1).select(
        "id", F.explode(templates).alias("template")
    )
    alphabets = F.create_map(
        *(F.lit(part) for pair in _ALPHABETS.items() for part in pair)
    )

    def fill_placeholders(part_index: int) -> Column:
        def substitute_char(char: Column, position: Column) -> Column:
            alphabet = F.try_element_at(alphabets, char)
            char_index = F.pmod(
                F.hash("id", "template", F.lit(part_index), position),
                F.length(alphabet),
            )
            return F.coalesce(alphabet.substr(char_index + 1, F.lit(1)), char)

        chars = F.split(F.split("template", "\t")[part_index], "")
        return F.array_join(F.transform(chars, substitute_char), "")

    kind = F.split("template", "\t")[3].alias("kind")
    parts = rows.select(
        fill_placeholders(0).alias("before"),
        fill_placeholders(1).alias("value"),
        fill_placeholders(2).alias("after"),
        kind,
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda candidate: candidate["kind"] != "")
    return parts.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _templates() -> Iterator[tuple[str, str, str, str]]:
    """Yield (prefix, value format, suffix, kind) tuples, with an empty kind for non-PII."""
    cases = [
        (_NON_PII_FORMATS, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS, ""),
        (_UNAMBIGUOUS_FORMATS["phone"][:3], _TRAILING_NUMBER_CONTEXTS, "phone"),
    ]
    for kind, pii_contexts in _PII_CONTEXTS.items():
        unambiguous, ambiguous = (
            _UNAMBIGUOUS_FORMATS.get(kind, ()),
            _AMBIGUOUS_FORMATS[kind],
        )
        cases += [
            (unambiguous + ambiguous, pii_contexts, kind),
            (unambiguous, _NEUTRAL_CONTEXTS, kind),
            *(
                ((fmt,), _NON_PII_CONTEXTS, "" if fmt in _SERIAL_LIKE_FORMATS else kind)
                for fmt in unambiguous
            ),
            (ambiguous, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS, ""),
            (_NON_PII_FORMATS[:3], pii_contexts, ""),
        ]
    for formats, contexts, kind in cases:
        for fmt, context in product(formats, contexts):
            prefix, suffix = context.split("{}")
            yield prefix, fmt, suffix, kind
