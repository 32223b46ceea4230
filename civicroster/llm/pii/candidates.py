"""Regex patterns that generate candidate PII spans, and the features used to score them.

Quantifiers are possessive and most patterns cannot start matching inside a run. This keeps runtime
linear and stack depth constant on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicroster.llm.pii.spans import let, matches


class PiiKind(NamedTuple):
    """Patterns for a PII kind's typical format and the keywords that usually precede it."""

    typical: str
    cues: str


_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PII_KINDS = {
    "email": PiiKind(
        r"\S+@\S+\.\p{L}{2,}|\S+ ?[\[(]at[\])].+dot.+", "mail|contact|write to|reach"
    ),
    "ip": PiiKind(
        r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}|\p{XDigit}{4}:.*:.+",
        r"\bip|host|client",
    ),
    "card": PiiKind(
        r"[3-6]\d{3}(?:[ .-]\d{4}){3}", "card|visa|amex|carte|karte|tarjeta"
    ),
    "phone": PiiKind(
        r"\+(?:\D*\d){9,15}|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
        r"phone|\bt[eé]l|call|mobil|\bcell|fax|m[oó]vil",
    ),
    "account": PiiKind(
        r"[A-Z]{2}\d\d(?: \w{4}){3,7}(?: \w{1,3})?", "iban|account|konto|compte|cuenta"
    ),
    "national_id": PiiKind(
        r"\d{3}-\d\d-\d{4}", r"\bssn|social security|tax id|passport"
    ),
    "secret": PiiKind(
        r"(?:sk[_-]|gh[pos]_|xox[bp]-|AKIA).+", r"token|secret|key|passw|bearer"
    ),
}

_NON_PII_CUES = r"order|invoice|version|isbn|\bsku|serial|tracking|\bref|commit|\bsha|md5|checksum|total|price"
_UNITS = r"^ ?(?:%|km|kg|ms|usd|eur|bytes|units|people)(?!\p{L})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def compute_luhn_term(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


class CandidateGenerator(NamedTuple):
    """A pattern for one PII kind, run only on texts containing ``clue`` (or a digit, if unset)."""

    kind: str
    pattern: str
    clue: str | None = None
    accepts: Callable[[Column], Column] = F.isnotnull


_LOCAL = "[A-Za-z0-9._%+-]"
_WIDE_LOCAL = r"[\p{L}\p{N}._%+-]"

# High-precision patterns: accepted matches are always treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator(
        "ip",
        r"\d(?<!\d\d)\d*+(?:\.\d++){3}",
        accepts=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", accepts=_is_card),
    CandidateGenerator(
        "phone",
        r"\+\d[ ().\d-]+\d",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# High-recall patterns: the model rejects false positives such as dates and order numbers.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<!{_WIDE_LOCAL}){_WIDE_LOCAL}++ ?@ ?[\p{{L}}\d-]++(?:\.[\p{{L}}\d-]++)*+",
        "@",
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++(?: at | ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]++)++",
        "dot",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)", ":"
    ),
    CandidateGenerator("card", r"\d(?<!\d\d)(?:[ .-]?\d){11,18}+(?!\d)"),
    CandidateGenerator("phone", r"[+(\d](?<![\w+(].)(?:[ ()./-]{0,2}+\d){6,15}+(?!\d)"),
    # The two patterns above also consume a trailing number. These two stop at the standard length.
    CandidateGenerator("card", r"\d(?<!\d\d)\d{3}([ .-]?)\d{4}\1\d{4}\1\d{3,4}(?!\d)"),
    CandidateGenerator(
        "phone",
        r"(?:\+\d{1,3}[ .-]?|(?<!\d))(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    ),
    CandidateGenerator("account", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]){11,30}(?!\w)"),
    CandidateGenerator("national_id", r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)"),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+={0,2}"
    ),
)


def find_candidates(text: Column, generators: tuple[CandidateGenerator, ...]) -> Column:
    """Return the generators' matches in a non-null text, each with an added ``kind`` field."""

    def run_generator(generator: CandidateGenerator, has_digit: Column) -> Column:
        passes_prefilter = (
            text.contains(generator.clue) if generator.clue else has_digit
        )
        raw_matches = matches(
            F.when(passes_prefilter, text).otherwise(""), generator.pattern
        )
        accepted = F.filter(
            raw_matches, lambda match: generator.accepts(match["value"])
        )
        return F.transform(
            accepted, lambda match: match.withField("kind", F.lit(generator.kind))
        )

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(run_generator(gen, has_digit) for gen in generators)
        ),
    )


def kind_index(kind: Column) -> Column:
    """Return the one-based index of the kind in :data:`PII_KINDS`."""
    return F.array_position(F.lit(list(PII_KINDS)), kind)


def features(candidate: Column) -> Column:
    """Build the numeric feature array for a candidate's format and context."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def check_by_kind(predicate: Callable[[PiiKind], Column]) -> Column:
        return F.coalesce(
            *(F.when(kind == name, predicate(spec)) for name, spec in PII_KINDS.items())
        )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))

    is_short = F.length(value) <= 320
    feature_cols = (
        kind_index(kind),
        F.length(value),
        count_chars("0-9"),
        count_chars(r"\p{L}"),
        count_chars(" ().:/-"),
        is_short & check_by_kind(lambda spec: value.rlike(f"^(?:{spec.typical})$")),
        (kind == "card") & _is_card(value),
        value.rlike(
            r"^(?:\d{4}[./-]\d\d[./-]\d\d|\d\d?[./:-]\d\d[./:-]\d\d(?:\d\d)?)$"
        ),
        check_by_kind(
            lambda spec: before.rlike(
                rf"(?:{spec.cues})\p{{L}}*+(?:\W++\p{{L}}++){{0,2}}\W*+$"
            )
        ),
        before.rlike(rf"(?:{_NON_PII_CUES})\w*+(?:\W++\p{{L}}++)?\W*+$"),
        before.rlike(r"""[:=] ?["']?$"""),
        before.rlike(r"\w$") | after.rlike(r"^\w"),
        after.rlike(_UNITS),
    )
    return F.array(*(feature.cast("double") for feature in feature_cols))
