"""PII candidate detectors, and the regex, gazetteer and context labeling functions that vote on their matches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfacts.functions.binding import let

LABELERS = ("format", "checksum", "gazetteer", "cue", "counter_cue")
SHAPES = ("follows_assignment", "has_separators", "is_long", "runs_on")

# Gazetteers, written as regex alternations.
_GIVEN_NAMES = (
    "Alice|Andrew|Anna|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|Fatima|George|"
    "Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karen|"
    "Klaus|Laura|Linda|Luis|Maria|María|Marie|Mary|Matthew|Michael|Miguel|Mohammed|Olivia|Patricia|Paul|"
    "Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
_PLACES_AND_FIRMS = (
    "Airport|Avenue|Bank|Bay|City|College|Company|Corp|County|Hospital|Hotel|Inc|Island|Lake|Ltd|Museum|Park|"
    "River|Road|School|Street|University"
)
_STREET_WORDS = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Rd|Road|St|Street"
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|outlook|protonmail|yahoo"
_KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|hf_|sk-|sk_live_|xox[abp]-"
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|65"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"

# Context keywords, matched against the lowercased text immediately before a span.
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_CARD_CUES = "account|amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_COUNTER_CUES = "build|checksum|commit|digest|doi|hash|invoice|isbn|md5|order|serial|sha[0-9]*|sku|tracking|version"

_TITLE = r"(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? "
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_PLACEHOLDER = r"^\W*+(\w)(?:\1|\W)*+$|(?i:xxxx|changeme|placeholder|your_)"


@dataclass(frozen=True)
class Detector:
    """Defines candidate spans of one PII kind as the leftmost non-overlapping matches of ``pattern``.

    Matches from a *base* detector are accepted as PII unless they fail its ``check``, in which case they
    are dropped. Other matches depend on labeler votes. A match gets positive votes for matching
    ``strict`` or ``listed``, passing ``check`` or following one of the ``cues``. It gets negative votes
    for being a placeholder, failing ``check``, matching ``excluded`` or following a counter cue.
    """

    kind: str
    pattern: str
    cues: str
    strict: str | None = None
    check: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None
    is_base: bool = False
    needs_digit: bool = True

    def votes(self, found: Column, before: Column) -> list[Column]:
        """Return one vote per labeler in ``LABELERS``: 1 (positive), -1 (negative) or 0 (abstain)."""

        def vote(
            text: Column, positive_regex: str | None, negative_regex: str | None
        ) -> Column:
            positive_vote = (
                text.rlike(positive_regex).cast("int") if positive_regex else F.lit(0)
            )
            return (
                F.when(text.rlike(negative_regex), -1).otherwise(positive_vote)
                if negative_regex
                else positive_vote
            )

        def build_cue_regex(keywords: str, max_words_between: int) -> str:
            return rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+\z"

        return [
            vote(found, self.strict, _PLACEHOLDER),
            F.when(self.check(found), 1).otherwise(-1) if self.check else F.lit(0),
            vote(found, self.listed, self.excluded),
            vote(F.lower(before), build_cue_regex(self.cues, 2), None),
            vote(F.lower(before), None, build_cue_regex(_COUNTER_CUES, 1)),
        ]


def shapes(found: Column, before: Column, after: Column) -> list[Column]:
    """Return the ``SHAPES`` features as 0/1 columns. The classifier uses them, but the labelers do not."""
    flags = (
        before.rlike(r"""[:=][ "']*\z"""),
        found.rlike("[ ().-]"),
        F.length(found) >= 20,
        after.rlike(r"^[./-]\w"),
    )
    return [flag.cast("int") for flag in flags]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column, fewest: int = 16) -> Column:
    def is_valid(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            value = F.substring(digits, -position, F.lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(value > 9, value - 9).otherwise(value)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(digits).between(fewest, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(_digits(found), is_valid)


def _passes_mod_97(found: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    chars = F.regexp_extract_all(
        F.regexp_replace(found, "^(.{4})(.*)", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


# Quantifiers are possessive and matches are only attempted at the start of a character run, so long
# runs match in linear time without overflowing the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|email|mail|mailto|write",
        strict=r"\.[A-Za-z]{2,24}$",
        listed=rf"(?i)@(?:{_MAIL_PROVIDERS})\.",
        is_base=True,
        needs_digit=False,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|login|server",
        check=lambda found: found.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
        ),
        excluded=r"^(?:0|127|255)\.",
        is_base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _CARD_CUES,
        check=_passes_luhn,
        listed=f"^(?:{_CARD_ISSUERS})",
        is_base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        check=lambda found: F.length(_digits(found)).between(8, 15),
        is_base=True,
    ),
    Detector(
        "telephone",
        r"(?=[(\d])(?<![\w-])(?:(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{5,8})"
        r"(?!-?\w)",
        cues=_PHONE_CUES,
        strict=r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}$",
    ),
    Detector(
        "account",
        r"\d(?<!\w\d|\d\.\d)(?:\d{12,18}|\d{3}([ -])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
        cues=_CARD_CUES,
        check=lambda found: _passes_luhn(found, fewest=13),
        excluded=f"^(?!{_CARD_ISSUERS})",
    ),
    Detector(
        "ssn",
        r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?!-?\w)",
        cues="social security|ssn|taxpayer",
        check=lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        cues="account|iban|konto|transfer",
        check=_passes_mod_97,
        excluded=f"^(?!{_IBAN_COUNTRIES})",
    ),
    Detector(
        "secret",
        r"(?<![\w+-])(?=[\w+-]{16})(?=[\w+-]*\d)(?=[\w+-]*[A-Za-z])[\w+/-]++={0,2}",
        cues="apikey|authorization|bearer|credential|key|passwd|password|secret|token",
        strict=r"^(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_\w{36})$",
        listed=f"^(?:{_KEY_PREFIXES})",
    ),
    Detector(
        "password",
        r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?<=(?i:password|passwd|passwort|pwd)["']? ?[=:] ?["']?)[^\s"',;]{4,}+""",
        cues="passwd|password|passwort|pwd",
        excluded=r"(?i)^(?:false|none|null|required|string|true)\W*$|^[$<{\[]",
        needs_digit=False,
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<!\p{{L}})"
        rf"(?:{_TITLE}(?:{_CAPITALISED} )?|(?:{_GIVEN_NAMES}) |(?<=[Nn]ame is |[Nn]ame: |Dear ){_CAPITALISED} )"
        + _CAPITALISED,
        cues="author|contact|dear|name|patient|signed",
        strict=f"^{_TITLE}",
        listed=f"^(?:{_TITLE})?(?:{_GIVEN_NAMES}) ",
        excluded=f" (?:{_PLACES_AND_FIRMS})$",
        needs_digit=False,
    ),
    Detector(
        "address",
        rf"\d(?<!\w\d)\d{{0,4}} (?:{_CAPITALISED} ){{1,3}}(?:{_STREET_WORDS}|Place|Square|Way)(?!\p{{L}})",
        cues="address|lives|resides|ship|visit",
        listed=f" (?:{_STREET_WORDS})$",
    ),
    Detector(
        "birthdate",
        r"\d(?<![\w.]\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\w)",
        cues="birth|birthday|born|dob|geboren|nacida|nacido|né|née",
    ),
)
