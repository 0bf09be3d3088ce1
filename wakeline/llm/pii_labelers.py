"""PII candidate rules and the labeling functions that vote on their matches: 1 for PII, -1 for non-PII, 0 to abstain.

The patterns use look-behinds and possessive quantifiers so that Java matches them in linear time and constant
stack space, even on a megabyte of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    when,
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, words in non-person entity names, street types, months and top-level domains.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Chen Claire Daniel David Elena Elizabeth Emma "
    "Fatima Francisco Hans Isabel Ivan James Jane Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda Luis "
    "Maria Marie María Mary Michael Michel Mohammed Nicolas Olga Patricia Paul Peter Pierre Priya Raj Richard "
    "Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki"
)
_NON_PERSON_WORDS = _any_of(
    "Airport Avenue Bank Church City College Commons Company Foundation Group Hospital Hotel Inc Institute Lake "
    "License Ltd Museum Park Public Reserved Rights River Road School Street University Version"
)
_STREET_TYPES = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
_MONTHS = _any_of(
    "January February March April May June July August September October November December"
)
_TOP_LEVEL_DOMAINS = _any_of(
    "at au be biz br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
# Role-based mailboxes, and private, loopback and link-local networks. Neither identifies a person.
_ROLE_MAILBOX = rf"(?i)^{_any_of('abuse admin contact info no-?reply postmaster sales support webmaster')}\b"
_LOCAL_NETWORK = r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\."
# Numbers that do not start with the issuer prefix of a major card network.
_NO_CARD_ISSUER = r"^(?!2[2-7]|3[04-8]|4|5[1-5]|6011|62|64[4-9]|65)"

# Context words, in English, French, German and Spanish.
_TITLES = "Dear Doctor Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Patient Prof Señor Señora Sr Sra"
_MAIL_CUES = "contact correo courriel e-mail email kontakt mail write"
_PHONE_CUES = "appelez call cell fax handy llame mobile móvil phone tel telefon telephone teléfono tél téléphone"
_CARD_CUES = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_NOT_PERSONAL_BEFORE = "article build commit doi invoice isbn item model order part release section serial sku version"
_NOT_PERSONAL_AFTER = "bytes corp eur gmbh inc kg km ltd units usd"
_PERSONAL_AFTER = "asked cvc cvv died exp expires lives said says wrote"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_REST_OF_CARD = "[0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"


def _regex_predicate(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    terms = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(
            terms, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        )
        % 10
        == 0
    )


class Rule(NamedTuple):
    """A pattern that finds candidates of one PII ``kind``, with the settings that labelers use to vote on them."""

    kind: str
    pattern: str
    # Name of the ``HINTS`` prefilter that a text must pass before the pattern is applied.
    hint: str | None
    # Prior probability that a candidate is PII, before any labeler votes.
    prior: float
    cues: str
    is_well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    listed_against: str | None = None
    # Whether a well-formed candidate is treated as PII regardless of the votes.
    is_base: bool = False


HINTS = {
    "at_sign": lambda text: text.contains("@"),
    "bracket": lambda text: text.contains("at]") | text.contains("at)"),
    "digit": _regex_predicate("[0-9]"),
    "password": lambda text: text.contains("assw") | text.contains("ASSW"),
    "plus_sign": lambda text: text.contains("+"),
}

RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="at_sign",
        prior=0.8,
        cues=_MAIL_CUES,
        is_well_formed=_regex_predicate("@"),
        listed=rf"(?i)\.{_TOP_LEVEL_DOMAINS}$",
        listed_against=_ROLE_MAILBOX,
        is_base=True,
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="digit",
        prior=0.5,
        cues="address client from host ip login server",
        is_well_formed=_regex_predicate(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        listed_against=_LOCAL_NETWORK,
        is_base=True,
    ),
    Rule(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        hint="digit",
        prior=0.4,
        cues=_CARD_CUES,
        is_well_formed=_passes_luhn,
        listed_against=_NO_CARD_ISSUER,
        is_base=True,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="digit",
        prior=0.6,
        cues=_PHONE_CUES,
        is_well_formed=lambda value: length(_extract_digits(value)).between(9, 15),
        listed_against=r"^\+0",
        is_base=True,
    ),
    # The two patterns above greedily consume an adjacent number, such as an expiry date, and then fail validation.
    # The next two find a card or phone number inside such a digit sequence.
    Rule(
        "card",
        rf"[0-9](?<![0-9].)(?<![0-9][.-].)(?:(?<=[0-9] .)|(?={_REST_OF_CARD} [0-9])){_REST_OF_CARD}(?![0-9])",
        hint="digit",
        prior=0.4,
        cues=_CARD_CUES,
        is_well_formed=_passes_luhn,
        listed_against=_NO_CARD_ISSUER,
    ),
    Rule(
        "phone",
        r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ()-]{0,2}+[0-9]){9,14}?(?=[.)]*+ )",
        hint="plus_sign",
        prior=0.6,
        cues=_PHONE_CUES,
        is_well_formed=_regex_predicate(r"^\+[1-9]"),
    ),
    Rule(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,5}+",
        hint="bracket",
        prior=0.6,
        cues=_MAIL_CUES,
        listed=rf"(?i)\b{_TOP_LEVEL_DOMAINS}$",
        listed_against=_ROLE_MAILBOX,
    ),
    Rule(
        "phone",
        r"[(0-9](?<![0-9+(].)(?<![0-9][ .-].)"
        r"(?:[0-9]{2,3}+(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}|(?<=0)[1-9](?:[ ./-]?[0-9]){7,10}+)(?![ .-]?[0-9])",
        hint="digit",
        prior=0.3,
        cues=_PHONE_CUES,
        listed=r"^\([2-9][0-9]{2}\)",
        listed_against=r"^\(?0?8(?:00|33|44|55|66|77|88)",
    ),
    Rule(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="digit",
        prior=0.3,
        cues="security social ssn taxpayer",
        is_well_formed=_regex_predicate(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    Rule(
        "birth_date",
        r"[0-9](?<![0-9]{2})(?:[0-9]{3}-[01][0-9]-[0-3][0-9]"
        rf"|[0-9]?(?:[./][0-9]{{1,2}}[./]| {_MONTHS} )[12][0-9]{{3}})(?![0-9])",
        hint="digit",
        prior=0.15,
        cues="birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    ),
    Rule(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+ (?:{_CAPITALISED} ){{1,3}}{_STREET_TYPES}\b",
        hint="digit",
        prior=0.4,
        cues="address deliver home lived lives living resides ship",
        listed=r"(?:Avenue|Boulevard|Lane|Road|Street)$",
    ),
    Rule(
        "password",
        r"(?<=(?:asswor[dt]|asswd|ASSWORD) ?[=:] ?[\"']?)[^\s\"']{4,}+",
        hint="password",
        prior=0.6,
        cues="account login user username",
        is_well_formed=_regex_predicate(r"^(?=.*[0-9])(?=.*\p{L}).{6}"),
        listed_against=r"(?i)^(?:[<${%]|changeme|example|none|null|password|secret|your)",
    ),
    Rule(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+(?= \p{{Lu}})(?<!\b{_any_of(_TITLES)})(?: {_CAPITALISED}){{1,2}}+",
        hint=None,
        prior=0.2,
        cues=f"{_TITLES} author name nom nombre regards signed sincerely",
        listed=rf"(?:^| ){_GIVEN_NAMES} ",
        listed_against=rf"\b{_NON_PERSON_WORDS}\b",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))


class Labeler(NamedTuple):
    """A labeling function with its prior accuracy on PII (``sensitivity``) and non-PII (``specificity``) spans."""

    name: str
    vote: Callable[[Rule, Column], Column]
    sensitivity: float
    specificity: float


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _format(rule: Rule, span: Column) -> Column:
    return (
        when(rule.is_well_formed(span.value), 1).otherwise(-1)
        if rule.is_well_formed
        else lit(0)
    )


def _vote_on_boundary(_: Rule, span: Column) -> Column:
    """Vote against a span that is part of a longer token, such as a checksum."""
    return (
        -concat(right(span.before, lit(1)), left(span.after, lit(1)))
        .rlike(r"[\p{L}0-9_]")
        .cast("int")
    )


def _vote_on_placeholder(_: Rule, span: Column) -> Column:
    return -span.value.rlike(r"(.)(?:[ .-]?\1){5}|123[ .-]?45[ .-]?6[ .-]?7").cast(
        "int"
    )


def _vote_on_gazetteer(rule: Rule, span: Column) -> Column:
    return _vote(
        *(
            span.value.rlike(pattern) if pattern else lit(False)
            for pattern in (rule.listed_against, rule.listed)
        )
    )


def _vote_on_context_before(rule: Rule, span: Column) -> Column:
    def is_preceded_by(cues: str, max_gap_words: int) -> Column:
        gap_pattern = rf"(?:[^\p{{L}}\n]++\p{{L}}++){{0,{max_gap_words}}}"
        return span.before.rlike(
            rf"(?iu)(?<!\p{{L}}){_any_of(cues)}{gap_pattern}\P{{L}}*+\z"
        )

    return _vote(is_preceded_by(_NOT_PERSONAL_BEFORE, 1), is_preceded_by(rule.cues, 2))


def _vote_on_context_after(_: Rule, span: Column) -> Column:
    cues = (_NOT_PERSONAL_AFTER, _PERSONAL_AFTER)
    return _vote(
        *(
            span.after.rlike(rf"(?i)^[ ,(]++{_any_of(words)}(?!\p{{L}})")
            for words in cues
        )
    )


LABELERS = (
    Labeler("format", _format, sensitivity=0.99, specificity=0.7),
    Labeler("boundary", _vote_on_boundary, sensitivity=0.95, specificity=0.9),
    Labeler("placeholder", _vote_on_placeholder, sensitivity=0.95, specificity=0.9),
    Labeler("gazetteer", _vote_on_gazetteer, sensitivity=0.98, specificity=0.85),
    Labeler(
        "context_before", _vote_on_context_before, sensitivity=0.97, specificity=0.92
    ),
    Labeler("context_after", _vote_on_context_after, sensitivity=0.9, specificity=0.9),
)
