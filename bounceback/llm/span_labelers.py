"""PII type definitions: the patterns that find candidate spans and the labelers that vote on them.

Each type has a regex labeler for the span's format, a gazetteer labeler for known names and prefixes, and a context
labeler for the preceding words. A labeler votes 1 (PII), -1 (not PII) or 0 (abstain).

Patterns use possessive quantifiers and only match from the start of a run of their characters. They find the same
matches as the plain patterns, but in linear time and without recursion, so a megabyte of digits can neither hang a
task nor overflow its stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.llm.expressions import phrase_pattern, array_sum, let, find_matches

Test = str | Callable[[Column], Column]
LABELERS = ("regex", "gazetteer", "context")


def matches_condition(text: Column, condition: Test | None) -> Column:
    """Return whether the text matches a regex or satisfies a predicate. ``None`` never matches."""
    if condition is None:
        return F.lit(False)
    return text.rlike(condition) if isinstance(condition, str) else condition(text)


@dataclass(frozen=True)
class Labeler:
    """Votes positive on a span if ``backs`` matches, else negative if ``doubts`` matches, and otherwise abstains."""

    backs: Test | None = None
    doubts: Test | None = None

    def vote(self, text: Column) -> Column:
        """Return 1 (PII), -1 (not PII) or 0 (abstain)."""
        return (
            F.when(matches_condition(text, self.backs), 1)
            .when(matches_condition(text, self.doubts), -1)
            .otherwise(0)
        )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type. A candidate that matches ``certain`` is reported regardless of the votes."""

    name: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    certain: Test | None = None
    # Whether every match contains a digit or an at sign, so that texts with neither can be skipped.
    marked: bool = True


# Gazetteers: common top-level domains, file extensions, card issuer prefixes, country calling codes, toll-free
# area codes, access key prefixes, street types, given names, and final words of non-person entity names.
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "eu",
    "uk",
    "de",
    "fr",
    "es",
)
_FILE_EXTENSIONS = ("png", "jpg", "gif", "svg", "css", "js")
_CARD_ISSUER_PREFIXES = ("4", "5[1-5]", "2[2-7]", "3[457]", "6011", "62", "65")
_CALLING_CODES = (
    "1",
    "7",
    "3[0-469]",
    "4[013-9]",
    "5[1-8]",
    "6[0-6]",
    "8[1246]",
    "9[0-58]",
)
_TOLL_FREE_PREFIXES = ("800", "833", "844", "855", "866", "877", "888")
_KEY_PREFIXES = ("AKIA", "AIza", "gh[pos]_", "glpat-", "sk[-_]", "xox[abp]-", "eyJ")
_STREET_TYPES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Boulevard",
    "Blvd",
    "Lane",
    "Drive",
    "Court",
    "Way",
)
_GIVEN_NAMES = (
    "Ahmed",
    "Alice",
    "Ana",
    "Andrew",
    "Anna",
    "Antonio",
    "Barbara",
    "Camille",
    "Carlos",
    "Carmen",
    "Charles",
    "Claire",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Emma",
    "Fatima",
    "François",
    "Hans",
    "James",
    "Jane",
    "Javier",
    "Jean",
    "Jennifer",
    "Jessica",
    "John",
    "Jorge",
    "Joseph",
    "Juan",
    "Julia",
    "Karen",
    "Klaus",
    "Laura",
    "Linda",
    "Lucas",
    "Lukas",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Mohammed",
    "Olivia",
    "Patricia",
    "Paul",
    "Peter",
    "Pierre",
    "Priya",
    "Richard",
    "Robert",
    "Sarah",
    "Sophie",
    "Susan",
    "Thomas",
    "Wei",
    "William",
)
_NON_PERSON_WORDS = (
    "Airport",
    "Bank",
    "Center",
    "Church",
    "City",
    "College",
    "Company",
    "County",
    "Foundation",
    "Hospital",
    "Inc",
    "Institute",
    "License",
    "Museum",
    "Park",
    "School",
    "University",
    *_STREET_TYPES,
)
# Context cues: words that precede a person's name, and words that precede a non-PII number.
_PERSON_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sra",
    "Dear",
    "Patient",
    "Name",
    "Signed",
)
_SENTENCE_OPENERS = (
    "The",
    "Ask",
    "Call",
    "Contact",
    "Email",
    "Hello",
    "Hi",
    "From",
    "To",
    "By",
)
_NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "part",
    "sku",
    "version",
    "section",
    "page",
)


def _starts_with(prefixes: tuple[str, ...], lead: str = "") -> str:
    return rf"\A{lead}(?:{'|'.join(prefixes)})"


def _ends_with(words: tuple[str, ...]) -> str:
    return phrase_pattern(words) + r"\z"


def _preceded_by(*cues: str, words_between: int = 2) -> str:
    return phrase_pattern(cues) + rf"(?:\W++\w++){{0,{words_between}}}\W*+\z"


def _has_digits(min_digits: int, max_digits: int) -> str:
    return rf"\A(?:[^0-9]*+[0-9]){{{min_digits},{max_digits}}}+\z"


def _is_card_number(value: Column) -> Column:
    doubled_digit_sums = F.array(
        *(F.lit(sum(divmod(2 * digit, 10))) for digit in range(10))
    )
    reversed_digits = F.reverse(find_matches(value, "[0-9]")).cast("array<int>")
    luhn_terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return value.rlike(_has_digits(12, 19)) & (array_sum(luhn_terms) % 10 == 0)


def _is_implausible_name(value: Column) -> Column:
    return let(
        F.split(value, " "),
        lambda words: F.size(words)
        > F.least(F.size(F.array_distinct(words)), F.lit(3)),
    )


_MATCH_ALL = r"\A"
_OCTET = r"(?>0*(?=[0-9]))(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP_ADDRESS = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_EMAIL_CONTEXT = Labeler(
    _preceded_by("e-?mail", "mailto", "contact", "write"),
    _preceded_by("src", "npm", "install"),
)
_EMAIL_GAZETTEER = Labeler(_ends_with(_TOP_LEVEL_DOMAINS), _ends_with(_FILE_EXTENSIONS))
_PHONE_CONTEXT = Labeler(
    _preceded_by("phone", "telephone", "tel", "mobile", "fax", "call"),
    _preceded_by(*_NON_PII_CUES),
)

KINDS = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=Labeler(r"\.[A-Za-z]{2,24}\z", _MATCH_ALL),
        gazetteer=_EMAIL_GAZETTEER,
        context=_EMAIL_CONTEXT,
        certain=_MATCH_ALL,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        regex=Labeler(_IP_ADDRESS, _MATCH_ALL),
        gazetteer=Labeler(doubts=r"\A(?:0|127|255)\."),
        context=Labeler(
            _preceded_by("ip", "host", "client", "address"),
            _preceded_by(*_NON_PII_CUES),
        ),
        certain=_IP_ADDRESS,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?+[0-9]){11,}+",
        # Abstain on four groups of four digits that fail the Luhn check, as they may be a mistyped card number.
        regex=Labeler(_is_card_number, r"\A(?![0-9]{4}(?:[\x20-][0-9]{4}){3}\z)"),
        gazetteer=Labeler(
            rf"(?={_has_digits(15, 16)}){_starts_with(_CARD_ISSUER_PREFIXES)}"
        ),
        context=Labeler(
            _preceded_by("card", "visa", "mastercard", "amex"),
            _preceded_by(*_NON_PII_CUES),
        ),
        certain=_is_card_number,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        regex=Labeler(_has_digits(9, 15), _MATCH_ALL),
        gazetteer=Labeler(
            rf"(?={_has_digits(7, 17)})"
            + _starts_with(_CALLING_CODES, lead=r"\+")
            + "[^0-9]"
        ),
        context=_PHONE_CONTEXT,
        certain=_has_digits(9, 15),
    ),
    PiiType(
        "local_phone",
        r"(?=[0-9(])(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        regex=Labeler(r"\A(?:\([0-9]+\)|[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}\z)"),
        gazetteer=Labeler(doubts=_starts_with(_TOLL_FREE_PREFIXES, lead=r"\(?")),
        context=_PHONE_CONTEXT,
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=Labeler(r"-(?!00)..-(?!0000)", _MATCH_ALL),
        gazetteer=Labeler(doubts=_starts_with(("000", "666", "9"))),
        context=Labeler(
            _preceded_by("ssn", "social security", "tax id"),
            _preceded_by(*_NON_PII_CUES),
        ),
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        regex=Labeler(r"[A-Za-z0-9]{32}", r"[a-z]{3}[_-][a-z]{3,20}[_-]"),
        gazetteer=Labeler(_starts_with(_KEY_PREFIXES)),
        context=Labeler(
            r"(?i)(?:token|secret|password|key|bearer)(?: is)?\W*+\z",
            _preceded_by(
                "commit",
                "sha[0-9]*",
                "md5",
                "checksum",
                "digest",
                "uuid",
                *_NON_PII_CUES,
            ),
        ),
    ),
    PiiType(
        "address",
        rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD}){{2,4}}+",
        regex=Labeler(doubts=r"\A0"),
        gazetteer=Labeler(_ends_with(_STREET_TYPES)),
        context=Labeler(
            _preceded_by("lives", "resides", "address", "ship"),
            _preceded_by(*_NON_PII_CUES),
        ),
    ),
    PiiType(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{'|'.join(_PERSON_CUES + _SENTENCE_OPENERS)}) )"
        rf"{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})++",
        regex=Labeler(doubts=_is_implausible_name),
        gazetteer=Labeler(
            rf"\A(?!.*{_ends_with(_NON_PERSON_WORDS)}).*{phrase_pattern(_GIVEN_NAMES)} ",
            _ends_with(_NON_PERSON_WORDS),
        ),
        context=Labeler(
            _preceded_by(*_PERSON_CUES, "name is", words_between=0),
            _preceded_by("the", words_between=0),
        ),
        marked=False,
    ),
)
