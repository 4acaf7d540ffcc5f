"""PII detector definitions: regexes that generate candidate spans, and word lists used by the labelling functions.

Patterns are Java regular expressions. Their quantifiers are possessive or bounded and they match only from the start
of a character run, so matching takes linear time and constant stack space on texts of any length.
"""

from typing import NamedTuple

from seamark.functions.sql_text import literal

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles Claire Daniel David
    Elena Elizabeth Emily Emma Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Karl Klaus Laura Linda Louis Lucía Luis Lukas Manuel Margaret Maria María
    Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

# Capitalised words that indicate a place, an organisation or the start of a sentence rather than a person's name.
NAME_STOPWORDS = """
    Airport Avenue Bank Church City College Company County Das Der Die El Foundation Hospital Inc Institute Island La
    Lake Le Les License Los Ltd Museum New Park River Road Saint San School Street The This University
""".split()

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra".split()

# Street types, which follow the name in English and precede it in French and Spanish.
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way".split()
)
STREET_PREFIXES = "allée avenida avenue boulevard calle chemin rue".split()

# API key prefixes of widely used services.
API_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ sk_live_ xoxb- xoxp-".split()

# Common top-level domains.
TOP_LEVEL_DOMAINS = "ca com de edu es eu fr gov info io net org uk".split()

# Cue words indicating that the following number is not personal data.
NON_PII_CUES = "build example invoice isbn model order part release sample serial sku ticket version".split()


def any_of(words: list[str]) -> str:
    """Build a regex alternation that matches any of the words."""
    return f"(?:{'|'.join(words)})"


def matches(pattern: str, column: str = "found") -> str:
    """Build a SQL predicate that tests whether a column contains a match for the pattern."""
    return f"{column} rlike {literal(pattern)}"


class Detector(NamedTuple):
    """Generates candidate spans of one kind from texts that pass the cheap `guard` prefilter.

    `well_formed` (format check), `listed` (allowlist) and `barred` (denylist) are SQL predicates on the matched text
    `found`, its `digits` and the preceding context `before`. `cues` matches words that typically precede this kind.
    A base detector's spans are always kept if well formed, and always dropped otherwise.
    """

    kind: str
    pattern: str
    guard: str
    cues: str
    well_formed: str = "null"
    listed: str = "false"
    barred: str = "false"
    is_base: bool = False


_DIGIT = "(ascii(substr(digits, -place, 1)) - 48)"
_LUHN_CHECK = f"""aggregate(sequence(1, length(digits)), 0, (total, place) ->
    total + if(place % 2 = 1, {_DIGIT}, {_DIGIT} * 2 % 10 + int({_DIGIT} >= 5))) % 10 = 0"""
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME = r"\p{Lu}\p{Ll}{1,30}+"
_ALL_SAME_DIGIT = matches(r"^([0-9])\1*+$", "digits")
_AMERICAN_PHONE = r"(?:\([2-9]..\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}"
_FRENCH_PHONE = "0[1-9](?:[ .][0-9]{2}){4}"
_EMAIL_CUES = "contact|courriel|correo|e-?mail|mail|write"
_PHONE_CUES = (
    "call|cell|contact|fax|mobile|phone|tel|telefon|teléfono|telephone|tél|téléphone"
)
_SECRET_NAMES = "(?i:password|passwd|secret|token|key)"

DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        guard="contains(text, '@')",
        cues=_EMAIL_CUES,
        well_formed="true",
        listed=matches(rf"\.{any_of(TOP_LEVEL_DOMAINS)}$"),
        is_base=True,
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        guard="has_digit",
        cues="address|client|host|ip|server",
        well_formed=matches(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        barred=matches(r"^(?:0|127|255)\."),
        is_base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        guard="has_digit",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        well_formed=f"if(length(digits) between 13 and 19, {_LUHN_CHECK}, false)",
        listed=matches("^(?:4|5[1-5]|3[47]|6011)"),
        is_base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        guard="contains(text, '+')",
        cues=_PHONE_CUES,
        well_formed="length(digits) between 9 and 15",
        listed=matches(r"^\+(?:1|3[0-49]|4[1349]|5[25]|61|8[16]|91)"),
        is_base=True,
    ),
    Detector(
        "email",
        r"(?<![\w.])[\w.]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?: ?[\[(](?i:dot)[\])] ?|\.)[\w-]++)++",
        guard=" or ".join(
            f"contains(text, '{at}{bracket}')"
            for at in ("at", "At", "aT", "AT")
            for bracket in "])"
        ),
        cues=_EMAIL_CUES,
        well_formed=matches("[A-Za-z]{2}$"),
        listed=matches(rf"\b{any_of(TOP_LEVEL_DOMAINS)}$"),
    ),
    Detector(
        "phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w-])",
        guard="has_digit",
        cues=_PHONE_CUES,
        well_formed=f"""case when {matches(f"^(?:{_AMERICAN_PHONE}|{_FRENCH_PHONE})$")} then true
            when length(digits) not between 7 and 12 then false end""",
        barred=f"{_ALL_SAME_DIGIT} or {matches('^(?:19|20)[0-9]{2}[ .-]|[.-][0-9]{2}[.-](?:19|20)[0-9]{2}$')}",
    ),
    Detector(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        guard="has_digit",
        cues="id|security|ssn|taxpayer",
        well_formed=matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        barred=_ALL_SAME_DIGIT,
    ),
    Detector(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        guard="has_digit",
        cues="birth|birthday|born|dob|geboren|nacida|nacido|née?",
    ),
    Detector(
        "address",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}},? (?:(?:{_NAME} ){{1,3}}{any_of(STREET_SUFFIXES)}\b"
        rf"|{any_of(STREET_PREFIXES)} (?:\p{{Ll}}{{1,3}} ){{0,2}}{_NAME}(?: {_NAME})?)",
        guard="has_digit",
        cues="address|adresse|dirección|habite|lives?|resides?",
        well_formed=matches("^[1-9]"),
        listed=matches(
            rf" {any_of([word for word in STREET_SUFFIXES + STREET_PREFIXES if len(word) > 2])}\b"
        ),
    ),
    Detector(
        "secret",
        rf"(?<![\w-]){any_of(API_KEY_PREFIXES)}[\w-]{{12,}}+",
        guard=" or ".join(
            f"contains(text, {literal(prefix)})" for prefix in API_KEY_PREFIXES
        ),
        cues=rf"\w{{0,20}}{_SECRET_NAMES}",
        well_formed="length(found) >= 20",
        listed="true",
    ),
    Detector(
        "secret",
        rf"(?<=[=: \"'])(?<=[=:] ?[\"']?)(?<={_SECRET_NAMES}[\"']? ?[=:] ?[\"']?)[^\s\"']{{6,}}+",
        guard="contains(text, '=') or contains(text, ':')",
        cues=rf"\w{{0,20}}{_SECRET_NAMES}",
        well_formed=f"{matches('[0-9]')} and {matches('[A-Za-z]')}",
        barred=matches(r"(?i)^(?:[<{$*]|x++$|changeme|example|your)"),
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?!{any_of(TITLES)}\b)"
        rf"(?:{_NAME} (?!{any_of(GIVEN_NAMES)} \p{{Lu}}){_NAME}|(?<=\b{any_of(TITLES)}\.? ){_NAME})(?!\p{{L}})",
        guard="true",
        cues="dear|name|named|nom|nombre|patient|regards|signed|sincerely",
        well_formed=f"if({matches(rf'\b{any_of(TITLES)}\.? $', 'before')}, true, null)",
        listed=matches(rf"^{any_of(GIVEN_NAMES)} "),
        barred=matches(rf"(?:^| ){any_of(NAME_STOPWORDS)}(?: |$)|^(\S+) \1$"),
    ),
)

KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
