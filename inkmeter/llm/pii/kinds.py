"""The kinds of personal data: how candidates are found, and what speaks for or against one.

Patterns are in Java's syntax. They start only at the head of a run and never give characters back, so that they
take linear time and constant stack on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    conv,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common names, mail providers, street words and key prefixes in English, German, French and Spanish.
GIVEN_NAMES = _regex_alternation("""
    Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emma Francisco Hans Isabelle James
    Jane Jean Jennifer John Jose José Joseph Juan Julia Klaus Laura Linda Luis Manuel Maria María Marie Mary Michael
    Michel Monika Nathalie Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie Susan Thomas William
""")
SURNAMES = _regex_alternation("""
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Hoffmann
    Johnson Jones Laurent Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez
    Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
""")
MAIL_PROVIDERS = _regex_alternation(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
)
STREET_WORDS = _regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street"
)
KEY_PREFIXES = _regex_alternation(
    "AIza AKIA eyJ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)
IBAN_COUNTRIES = _regex_alternation(
    "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
)
SSN_AREA_PATTERN = "(?!000|666)[0-8][0-9]{2}"

# Context cues: keywords that typically precede a value of each kind.
TITLES = _regex_alternation(
    "Dear Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
MAIL_CUES = _regex_alternation(
    "contact correo courriel e-mail email kontakt mail reach write"
)
PHONE_CUES = _regex_alternation(
    "call cell fax handy mobile móvil phone tel tél telefon teléfono telephone téléphone"
)
CARD_CUES = _regex_alternation("amex card carte kreditkarte mastercard tarjeta visa")
HOST_CUES = _regex_alternation("client host ip ipv4 ipv6 login server")
SECRET_CUES = _regex_alternation(
    "api_key apikey bearer key passwd password secret token"
)
BIRTH_CUES = _regex_alternation(
    "birth birthday born dob geboren geburtsdatum nacimiento naissance"
)
# Keywords that indicate a non-PII number, and words that often precede a name at the start of a sentence.
NEGATIVE_CUES = _regex_alternation(
    "build checksum commit hash invoice isbn md5 order release serial sha1 sha256 sku version"
)
SENTENCE_STARTERS = _regex_alternation(
    "Ask By Call Contact Email From Hello Hi Thanks The To"
)

DIGIT_PATTERN = "[0-9]"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPELLED_AT = r" ?[\[(]at[\])] ?"
SPELLED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^(?>{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}$")


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    """Validate the checksum: move the first four characters to the end, map A-Z to 10-35 and expect 1 modulo 97."""

    def mod97_step(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), mod97_step) == 1


def _has_diverse_characters(value: Column) -> Column:
    """Check for at least 8 distinct characters, to distinguish random keys from placeholders such as ``xxxx0000``."""
    return size(array_distinct(split(value, ""))) >= 8


@dataclass(frozen=True)
class PiiRule:
    """A rule for finding and validating candidates of one PII kind.

    Candidates are the leftmost non-overlapping matches of ``pattern``, in texts that match the cheaper prefilter
    ``needs``. Failing ``check`` is a negative vote; passing it is a positive vote only if ``is_proof`` is set.
    A valid match of a ``base`` rule is always reported. ``listed`` matches gazetteer entries in the value, and
    ``cues`` matches context keywords before it.
    """

    name: str
    pattern: str
    needs: str = DIGIT_PATTERN
    check: Callable[[Column], Column] = isnotnull
    is_proof: bool = False
    base: bool = False
    listed: str | None = None
    cues: str | None = None


PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_proof=True,
        base=True,
        listed=rf"(?i)@{MAIL_PROVIDERS}[0-9]*\.",
        cues=MAIL_CUES,
    ),
    PiiRule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_is_ip,
        is_proof=True,
        base=True,
        cues=HOST_CUES,
    ),
    PiiRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=_is_card,
        is_proof=True,
        base=True,
        cues=CARD_CUES,
    ),
    PiiRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=_is_phone,
        is_proof=True,
        base=True,
        cues=PHONE_CUES,
    ),
    PiiRule(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{SPELLED_AT}[\w-]++(?:{SPELLED_DOT}[\w-]++)++",
        needs=r"[\[(]at[\])]",
        is_proof=True,
        listed=rf"(?i){SPELLED_AT}{MAIL_PROVIDERS}\b",
        cues=MAIL_CUES,
    ),
    PiiRule(
        "phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}){0,3}+(?!\w)",
        check=lambda value: length(_extract_digits(value)).between(7, 12)
        & ~value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        listed=r"^\([2-9][0-9]{2}\) ?[2-9][0-9]{2}-[0-9]{4}$",
        cues=PHONE_CUES,
    ),
    PiiRule(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        check=lambda value: (regexp_count(value, lit("::")) == 1)
        | value.rlike("^(?:[^:]+:){7}[^:]+$"),
        listed=r"(?i)^(?:2[0-9a-f]{3}|fe80):",
        cues=HOST_CUES,
    ),
    PiiRule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        is_proof=True,
        listed=f"^{IBAN_COUNTRIES}",
        cues=_regex_alternation("account compte cuenta iban konto"),
    ),
    PiiRule(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=lambda value: ~value.rlike("-00-|0000$"),
        listed=f"^{SSN_AREA_PATTERN}",
        cues=_regex_alternation("security ssn"),
    ),
    PiiRule(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        cues=BIRTH_CUES,
    ),
    PiiRule(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        check=_has_diverse_characters,
        listed=f"^{KEY_PREFIXES}",
        cues=SECRET_CUES,
    ),
    PiiRule(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {CAPITALISED_WORD_PATTERN}){{1,3}} (?:{STREET_WORDS}|St|Way|Place)\b",
        listed=f" {STREET_WORDS}$",
        cues=_regex_alternation("address deliver lives resides ship"),
    ),
    PiiRule(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{TITLES} |{SENTENCE_STARTERS} ){CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN}){{1,2}}+",
        needs=r" (?<=\p{Ll} )\p{Lu}",
        check=lambda value: ~value.rlike(r"^(\S++) \1(?: |$)"),
        listed=rf"(?:^| ){GIVEN_NAMES} (?:\S++ )?{SURNAMES}(?: |$)",
        cues=rf"(?:{TITLES}(?=\.? $)|name is|name ist|me llamo|m'appelle)",
    ),
)

PII_KIND_NAMES = list(dict.fromkeys(rule.name for rule in PII_RULES))
