"""PII kinds, and the regex, gazetteer and context labelers that vote on candidate spans.

Patterns use possessive quantifiers and match only from the start of a character run. They match
the same text as their simpler forms, but run in linear time without stack growth on very long runs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, total

# Gazetteers: common given and family names, email providers, and access key prefixes.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrew|Anna|Antonio|Barbara|Bob|Carlos|Carmen|Charles|Claire|Daniel|David|"
    "Elizabeth|Emily|Emma|Fatima|Hans|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Karen|"
    "Klaus|Laura|Linda|Lisa|Luis|Maria|María|Marie|Mark|Mary|Michael|Mohammed|Olivia|Patricia|"
    "Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|Wei|William"
)
_FAMILY_NAMES = (
    "Anderson|Becker|Bernard|Brown|Chen|Clark|Davis|Doe|Dubois|Durand|Fernández|Fischer|Garcia|"
    "García|González|Harris|Jackson|Johnson|Jones|Khan|Kim|Kumar|Lee|Lopez|López|Martin|Martinez|"
    "Martínez|Meyer|Miller|Moore|Moreau|Müller|Nguyen|Patel|Petit|Rodriguez|Rodríguez|Rossi|"
    "Schmidt|Schneider|Singh|Smith|Taylor|Thompson|Wagner|Wang|Weber|White|Williams|Wilson|Zhang"
)
_MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|live|orange|outlook|proton|protonmail|web|yahoo"
)
_KEY_PREFIXES = "AIza|AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk-|sk_live_|xoxb-|xoxp-"
_STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Way"
)

# Context keywords that precede a phone number, a name, or a non-PII identifier.
_PHONE_CUES = (
    "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone|whatsapp"
)
_TITLES = "Contact|Dear|Dr|Frau|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
_NON_PII_CUES = (
    "build|checksum|commit|doi|hash|invoice|isbn|md5|order|release|serial|sha1|sha256|sku|"
    "tracking|version"
)

# Number of characters before a candidate that are available to the context labelers.
CONTEXT_CHARACTERS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    `pattern` matches candidates, all of which contain the substring `needs`, or a digit if it is
    unset. `is_valid` validates their format; for a `certain` kind, valid candidates are always
    accepted. `layout` matches the conventional formatting. `known` and `harmless` are the positive
    and negative gazetteers, and `cues` are context keywords that precede this kind of PII.
    """

    name: str
    pattern: str
    cues: str
    needs: str | None = None
    certain: bool = False
    is_valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    known: str | None = None
    harmless: str | None = None


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|mailto|write to",
        needs="@",
        certain=True,
        is_valid=lambda value: F.lit(True),
        layout=r"\.[A-Za-z]{2,}$",
        known=rf"(?i)@(?:{_MAIL_PROVIDERS})\.",
        harmless="(?i)^(?:admin|info|no-?reply|postmaster|support)@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="address|client|host|ip|server",
        certain=True,
        is_valid=_is_ip,
        harmless=r"^(?:0|127|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
        is_valid=_is_card,
        layout=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        known=r"^3[47](?:[ -]?[0-9]){13}$",
        harmless=r"^[0-9](?:[ -]?[0-9]){0,11}$",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        certain=True,
        is_valid=_is_phone,
        layout=r"^\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?[ .-][0-9 .-]{6,}$",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+].)(?<![0-9)][ .-].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues=_PHONE_CUES,
        layout=r"^(?:\([2-9][0-9]{2}\) ?[0-9]{3}-|[2-9][0-9]{2}([.-])[0-9]{3}\1)[0-9]{4}$",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cues="social security|ssn",
        is_valid=_is_ssn,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        is_valid=_is_iban,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        cues="api_?key|bearer|key|passwd|password|secret|token",
        known=f"^(?:{_KEY_PREFIXES})",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_STREET_TYPES})\b",
        cues="address|deliver to|lives? at|resides? at|ship to",
        known=" (?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street)$",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLES})"
        rf"(?: (?!(?:{_TITLES})\b)\p{{Lu}}\p{{Ll}}++){{1,2}}",
        cues=f"{_TITLES}|name|regards|signed|sincerely",
        needs=" ",
        known=rf"(?:^| )(?:{_GIVEN_NAMES}) (?:\S+ )?(?:{_FAMILY_NAMES})(?: |$)",
    ),
)


class Candidate(NamedTuple):
    """A match of a PII pattern, with its preceding context and the character that follows it."""

    kind: PiiKind
    value: Column
    before: Column
    after: Column


def _matches(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern).cast("int") if pattern else F.lit(0)


def _has_preceding_cue(candidate: Candidate, cues: str) -> Column:
    """Check whether a cue directly precedes the candidate, ignoring filler such as "number is"."""
    filler = r"(?:\W+(?:at|is|me|no|number|on|us))*\W*$"
    return _matches(
        candidate.before, rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}}){filler}"
    )


def _vote_on_format(candidate: Candidate) -> Column:
    validator = candidate.kind.is_valid
    return 2 * validator(candidate.value).cast("int") - 1 if validator else F.lit(0)


def _vote_against_embedded(candidate: Candidate) -> Column:
    adjacent_chars = F.concat(F.right(candidate.before, F.lit(1)), candidate.after)
    return -_matches(adjacent_chars, r"[\p{L}\p{N}_/]")


# Each labeler votes 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Candidate], Column]] = {
    "regex_format": _vote_on_format,
    "regex_layout": lambda candidate: _matches(candidate.value, candidate.kind.layout),
    "gazetteer_known": lambda candidate: _matches(
        candidate.value, candidate.kind.known
    ),
    "gazetteer_harmless": lambda candidate: -_matches(
        candidate.value, candidate.kind.harmless
    ),
    "context_cue": lambda candidate: _has_preceding_cue(candidate, candidate.kind.cues),
    "context_impersonal": lambda candidate: -_has_preceding_cue(
        candidate, _NON_PII_CUES
    ),
    "context_embedded": _vote_against_embedded,
}

# Extra features that do not vote; they are weighted only by the final classifier.
FEATURE_EXTRACTORS: dict[str, Callable[[Candidate], Column]] = {
    "assigned": lambda candidate: _matches(candidate.before, r"[:=]\s*[\"']?$"),
    "enclosed": lambda candidate: _matches(candidate.after, r"[\"')>\]]"),
}
