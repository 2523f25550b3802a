"""Regex patterns that generate candidate PII spans, and labeling functions that vote on them.

Patterns use possessive quantifiers and match only at the start of a run of their characters. They
find the same matches as the naive forms, but in linear time and without recursion on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from batledger.llm.expressions import let

# Gazetteers: common given names, email providers, street suffixes and access key prefixes.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andreas Andrew Anna Antonio Barbara Bob Camille Carlos Carmen Charles
    Claire Claudia Daniel David Elena Elizabeth Emily Emma Fatima Francisco François George Hans
    Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Lisa Lucía Luis Manuel Maria María Marie Mary Matthew Michael Michel Miguel
    Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
MAIL_SERVICES = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo yandex"
)
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ github_pat_ pk_live_ sk_live_"

# Words that identify role-based email addresses and organization names rather than individuals.
ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
INSTITUTION_WORDS = (
    "Airport Avenue Bank College Company Foundation Inc License Street University"
)

# Context words that precede a person's name, and those that precede a non-PII number or code.
TITLES = "Contact Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
NON_PII_KEYWORDS = "build checksum commit hash invoice isbn md5 order release section sha sha256 version"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), compute_luhn_term)
        passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        return when(length(digits).between(16, 19), passes_luhn).otherwise(False)

    return let(_extract_digits(value), is_valid)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. All rules except `check` and the flags are regexes.

    A match of a `base` kind is PII if and only if it passes `check`; the classifier decides for
    other kinds. With `closed_list`, a value that does not match `listed` gets a negative vote.
    """

    name: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    impersonal: str | None = None
    base: bool = False
    closed_list: bool = False
    needs: str | None = "[0-9]"


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact courriel correo email mail write",
        check=lambda value: lit(True),
        layout=r"^[A-Za-z][^@]{0,63}@.{1,200}\.[A-Za-z]{2,24}$",
        listed=rf"(?i)@{_regex_alternation(MAIL_SERVICES)}[0-9]*\.",
        impersonal=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        base=True,
        needs="@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login server",
        check=_has_valid_octets,
        layout=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte credit karte mastercard tarjeta visa",
        check=_is_card_number,
        layout=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=r"^(?=.{15})(?:4|5[1-5]|3[47]|6011|65)",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
        check=lambda value: length(_extract_digits(value)).between(8, 15),
        layout=r"^\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}$",
        listed=r"^\+(?:1|7|33|34|39|44|49|52|55|61|81|86|91)",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        cues="call cell fax mobile phone tel",
        check=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        layout=r"^\(",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="security ssn taxpayer",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "address",
        r"(?<![0-9.])[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}+){2,3}",
        cues="address deliver lives living resides ship",
        listed=rf" {_regex_alternation(STREET_WORDS)}\b",
        closed_list=True,
    ),
    PiiKind(
        "secret",
        r"(?<!\w)(?=\w{16})(?:A[KS]IA[A-Z0-9]{16}|(?=[A-Za-z_]*+[0-9])(?![0-9]++(?!\w))\w++)",
        cues="api_key apikey bearer key passwd password pwd secret token",
        layout=r"^(?:[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,6}_\w{20,200})$",
        listed=f"^{_regex_alternation(KEY_PREFIXES)}",
        needs=None,
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(TITLES)} )"
        r"\p{Lu}\p{Ll}{1,20}+(?: \p{Lu}\p{Ll}{1,20}+){1,2}(?!\p{L})",
        cues=f"{TITLES} called name signed",
        listed=rf"(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
        impersonal=rf"\b{_regex_alternation(INSTITUTION_WORDS)}\b",
        closed_list=True,
        needs=None,
    ),
)


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return when(condition, if_true).otherwise(if_false)


def _is_preceded_by(span: Column, words: str) -> Column:
    """Check whether any of `words` precedes the span, with at most one other word in between."""
    return span["before"].rlike(
        rf"(?iU)\b{_regex_alternation(words)}\W{{1,4}}(?:\w{{1,8}}\W{{1,4}})?$"
    )


def _label_by_format(kind: PiiKind, span: Column) -> Column | None:
    return kind.check and _vote(kind.check(span["value"]), 1, -1)


def _label_by_layout(kind: PiiKind, span: Column) -> Column | None:
    return kind.layout and _vote(span["value"].rlike(kind.layout), 1)


def _label_placeholder(kind: PiiKind, span: Column) -> Column:
    return _vote(span["value"].rlike(r"(\w)(?:\W?\1){7}|^(\p{L}{1,21}) \2(?: |$)"), -1)


def _label_by_gazetteer(kind: PiiKind, span: Column) -> Column | None:
    return kind.listed and _vote(span["value"].rlike(kind.listed), 1, -kind.closed_list)


def _label_impersonal(kind: PiiKind, span: Column) -> Column | None:
    return kind.impersonal and _vote(span["value"].rlike(kind.impersonal), -1)


def _label_by_cue(kind: PiiKind, span: Column) -> Column:
    return _vote(_is_preceded_by(span, kind.cues), 1)


def _label_by_field_name(kind: PiiKind, span: Column) -> Column:
    return _vote(
        span["before"].rlike(
            rf"(?iU){_regex_alternation(kind.cues)}\W{{0,2}}[=:]\W{{0,2}}$"
        ),
        1,
    )


def _label_by_non_pii_keyword(kind: PiiKind, span: Column) -> Column:
    return _vote(_is_preceded_by(span, NON_PII_KEYWORDS), -1)


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain), or returns None for unsupported kinds.
LABELERS = {
    "format_check": _label_by_format,
    "usual_layout": _label_by_layout,
    "placeholder": _label_placeholder,
    "gazetteer": _label_by_gazetteer,
    "impersonal": _label_impersonal,
    "cue": _label_by_cue,
    "named_field": _label_by_field_name,
    "other_code": _label_by_non_pii_keyword,
}

# Features that no labeler uses. They let the classifier score spans on which all labelers abstain.
FEATURE_PATTERNS = {
    "is_long": ("value", "^.{24}"),
    "has_separators": ("value", "[ .-]"),
    "is_quoted": ("before", "[\"']$"),
    "opens_sentence": ("before", r"(?:[.!?] |\n)\z"),
    "runs_on": ("after", r"^\w"),
}
