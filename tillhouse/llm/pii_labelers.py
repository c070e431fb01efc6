"""Candidate PII spans, and the regex, gazetteer and context labelers that vote on them.

Patterns use possessive quantifiers and are anchored at the start of a run, so long runs of letters or
digits match in linear time without overflowing the stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.spans import let, find_regex_matches

_CONTEXT_CHARACTERS = 32

# Common given names in English, Spanish, French and German.
_GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Paul Peter George
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emma Olivia Alice Jane Laura
    José Juan Carlos Luis Miguel Antonio María Maria Carmen Lucía Sofia Isabel
    Jean Pierre Jacques Louis Marie Camille Sophie Claire Hans Klaus Jürgen Stefan Wolfgang Anna Ursula Monika
"""
# Titles and greetings that precede a name.
_SALUTATIONS = (
    "Mr Mrs Ms Miss Dr Prof Dear Hello Contact Herr Frau Monsieur Madame Señor Señora"
)
# Words indicating that a capitalised phrase names an organisation, a place or a document.
_NON_PII_WORDS = """
    License Licence Version Public Foundation Company Inc Ltd University Institute School Church Hospital Museum
    City County River Lake Airport Chapter Act Award
"""
# Street types and their abbreviations.
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Way Place"
)
# Common top-level domains.
_TOP_LEVEL_DOMAINS = "com org net edu gov io uk de fr es"
# Keywords that precede a non-personal number or identifier.
_NON_PII_KEYWORDS = "version release build order invoice isbn serial sku part tracking commit checksum sha md5 page"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 7064 checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


class PiiKind(NamedTuple):
    """A kind of PII: the regex ``pattern`` that finds its candidates, and the rules its labelers apply.

    ``needs`` is a prefilter regex: texts that don't match it are skipped. ``shape`` matches the usual format,
    ``listed`` matches part of the value against a gazetteer, and ``cues`` are keywords that often precede it.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    shape: str | None = None
    listed: str | None = None
    check: Callable[[Column], Column] | None = None


# Matches of these kinds are PII if and only if they pass validation. Their other votes are only used for training.
BASE_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="email mail mailto contact write",
        shape=r"\.[A-Za-z]{2,24}$",
        listed=rf"(?i)\.{_regex_alternation(_TOP_LEVEL_DOMAINS)}$",
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip address host server client login",
        shape=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        check=_is_ip_address,
    ),
    PiiKind(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        cues="card visa mastercard amex credit debit",
        shape="^(?:[0-9]{4}[ -]?){4}$",
        listed="^(?:4|5[1-5]|3[47]|6011)[0-9 -]{11}",
        check=_is_card_number,
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone tel telephone call mobile fax",
        shape=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){3,5}$",
        listed=r"^\+(?:1|33|34|44|49|52|86|91)",
        check=_is_phone_number,
    ),
)
# Matches of these kinds are PII if the classifier accepts them.
LEARNED_KINDS = (
    PiiKind(
        "account",
        "[0-9]",
        "(?<![0-9])(?:[0-9]{8,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        cues="account acct card customer member passport policy",
        shape="^(?:[0-9]{4}[ -]?){4}$",
        listed="^(?:4|5[1-5]|3[47]|6011)[0-9 -]{13}",
    ),
    PiiKind(
        "local_phone",
        "[0-9]",
        r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues="phone tel telephone call mobile fax",
        shape=r"(?:\) ?|-)[0-9]{3}-[0-9]{4}$",
    ),
    PiiKind(
        "national_id",
        "[0-9]",
        "(?<![0-9-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9-])",
        cues="ssn social security taxpayer",
        shape="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    ),
    PiiKind(
        "iban",
        "[0-9]",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cues="iban account bank transfer",
        check=_is_iban,
    ),
    PiiKind(
        "secret",
        "[0-9]",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        cues="token key secret password bearer",
        listed="^(?:AKIA|gh[pos]_|sk[_-]|xox[bp]-)",
    ),
    PiiKind(
        "address",
        "[0-9]",
        r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address lives living resides ship deliver",
        listed=f" {_regex_alternation(_STREET_SUFFIXES)}$",
    ),
    PiiKind(
        "name",
        " ",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(_SALUTATIONS)} )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        cues=f"name named signed regards sincerely {_SALUTATIONS}",
        listed=f"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
    ),
)
KINDS = BASE_KINDS + LEARNED_KINDS


def _regex_vote(sign: int, text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern).cast("int") * sign if pattern else F.lit(0)


def _build_context_pattern(keywords: str) -> str:
    """Build a regex that matches any of the keywords with at most two words between it and the span."""
    return rf"(?iu)(?<!\p{{L}}){_regex_alternation(keywords)}(?:[^\p{{L}}\n]++\p{{L}}++){{0,2}}\P{{L}}*+$"


def _is_adjacent_to_alphanumeric(span: Column) -> Column:
    return span["before"].rlike(r"[\p{L}\p{N}]\z") | span["after"].rlike(
        r"^[\p{L}\p{N}]"
    )


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[PiiKind, Column], Column]] = {
    "regex_shape": lambda kind, span: _regex_vote(1, span["value"], kind.shape),
    "regex_check": lambda kind, span: (
        2 * kind.check(span["value"]).cast("int") - 1 if kind.check else F.lit(0)
    ),
    "gazetteer_personal": lambda kind, span: _regex_vote(1, span["value"], kind.listed),
    "gazetteer_impersonal": lambda _, span: _regex_vote(
        -1, span["value"], f"(?:^| ){_regex_alternation(_NON_PII_WORDS)}(?: |$)"
    ),
    "context_personal": lambda kind, span: _regex_vote(
        1, span["before"], _build_context_pattern(kind.cues)
    ),
    "context_impersonal": lambda _, span: _regex_vote(
        -1, span["before"], _build_context_pattern(_NON_PII_KEYWORDS)
    ),
    "context_glued": lambda _, span: -_is_adjacent_to_alphanumeric(span).cast("int"),
}

# Features that no labeler uses, which let the classifier generalise beyond the votes.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "long": lambda span: F.length(span["value"]) >= 16,
    "has_space": lambda span: span["value"].contains(" "),
    "opens_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?\n])\s*$"),
    "follows_label": lambda span: span["before"].rlike("[:=][ \"']*$"),
}


def find_candidate_spans(text: Column) -> Column:
    """Return all candidates as structs of ``start``, ``kind`` (an index into ``KINDS``), ``end``, ``votes`` and ``traits``."""
    prefilters = sorted({kind.needs for kind in KINDS})

    def find_for_kind(
        kind_idx: int, kind: PiiKind, full_text: Column, prefilter_hits: Column
    ) -> Column:
        def build_candidate(span: Column) -> Column:
            return F.struct(
                span["start"].alias("start"),
                F.lit(kind_idx).alias("kind"),
                span["end"].alias("end"),
                F.array(*[labeler(kind, span) for labeler in LABELERS.values()]).alias(
                    "votes"
                ),
                F.array(
                    *[feature(span).cast("int") for feature in SPAN_FEATURES.values()]
                ).alias("traits"),
            )

        candidates = F.transform(
            find_regex_matches(full_text, kind.pattern, _CONTEXT_CHARACTERS),
            build_candidate,
        )
        return F.when(
            prefilter_hits[prefilters.index(kind.needs)], candidates
        ).otherwise(F.array())

    def find_for_all_kinds(full_text: Column) -> Column:
        return let(
            F.array(*[full_text.rlike(prefilter) for prefilter in prefilters]),
            lambda hits: F.concat(
                *[
                    find_for_kind(kind_idx, kind, full_text, hits)
                    for kind_idx, kind in enumerate(KINDS)
                ]
            ),
        )

    return let(text, find_for_all_kinds)
