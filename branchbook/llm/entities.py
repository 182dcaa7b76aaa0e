"""Column expressions that detect PII in text and build format-preserving surrogate templates for each mention."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, grouped by script (Latin, Cyrillic, Greek) and then by gender (female, male).
GIVEN_NAMES = tuple(
    tuple(names.split())
    for names in (
        "Alice Anna Barbara Carmen Claire Elena Elizabeth Emily Emma Fatima Helga Isabel Jane Jennifer Julia Laura "
        "Linda Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula Yuki",
        "Ahmed Carlos Charles Daniel David Diego George Hans Jacques James John Jose Joseph Juan Klaus Luis Michael "
        "Miguel Mohammed Pablo Paul Peter Pierre Richard Robert Stefan Takashi Thomas William Wolfgang",
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    )
)
_TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()
_NAME_PARTICLES = "al bin da de del den der di dos du la le van von".split()
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace".split()

_NEVER_MATCH = "(?!)"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?![.-]\d)"
_CAPITALISED_WORD = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_HAS_DIGIT = r"(?=[A-Fa-f:-]{0,38}+\d)"
_SECRET_LABEL = r"""(?i:(?:api|access|private)[_-]?key|secret|token|passw(?:or)?d)["']? ?[:=] ?["']?"""
_SECRET_PREFIX = r"AKIA|gh[pousr]_|sk-"

# Regex for each entity kind. Order matters: the first match determines the kind.
_PATTERNS = {
    "email": (
        r"(?<![\p{L}\p{N}][._%+-])[\p{L}\p{N}]++(?:[._%+-][\p{L}\p{N}]++)*+[._%+-]?"
        r"@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
    ),
    "secret": rf"(?:{_SECRET_LABEL}|{_SECRET_PREFIX})(?=[A-Za-z_+/-]{{0,64}}+\d)[\w+/-]{{12,}}+",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}+|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    "ip_address": rf"{_NUMBER_START}(?:{_OCTET}\.){{3}}{_OCTET}{_NUMBER_END}",
    "ipv6_address": (
        rf"(?=[23Ff]\p{{XDigit}}{{3}}:){_HAS_DIGIT}"
        rf"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}|(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}})"
    ),
    "mac_address": rf"(?={_HEX_PAIR}[:-]){_HAS_DIGIT}{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})",
    "street_address": rf"{_NUMBER_START}\d{{1,5}}+[A-Z]?(?: {_CAPITALISED_WORD}){{1,3}} (?:{'|'.join(_STREET_TYPES)})",
    "card": rf"{_NUMBER_START}(?:\d{{13,19}}+|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
    "national_id": rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "phone": (
        rf"{_NUMBER_START}(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}"
        rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d(?:[ .-]?\d){{6,11}}){_NUMBER_END}"
    ),
}

# Mention prefixes that are formatting rather than part of the entity: a label, or a country and trunk code.
_PRESERVED_PREFIX_PATTERNS = {
    "secret": rf"\A(?:{_SECRET_LABEL})?(?:{_SECRET_PREFIX})?",
    "phone": r"\A(?:(?:\+\d{1,3}|1)(?=[ (.-])|\+1|\+\d\d)?[ (.-]*+0?",
}

# Kinds whose spaces and punctuation are only formatting, so "4111 1111" and "4111-1111" are the same entity.
SPACED_KINDS = ("iban", "card", "national_id", "phone")
_HEX_KINDS = ("ipv6_address", "mac_address")

# Maps each character class to its mask symbol, which is itself a member of the class.
_MASK_SYMBOLS = {
    r"\p{N}": "9",
    r"[\p{IsCyrillic}&&\p{Lu}]": "Я",
    r"[\p{IsCyrillic}&&\p{Ll}]": "я",
    r"[\p{IsGreek}&&\p{Lu}]": "Ω",
    r"[\p{IsGreek}&&\p{Ll}]": "ω",
    r"\p{IsHan}": "中",
    r"[\p{Lu}&&[^ЯΩ]]": "A",
    r"[\p{L}&&[^ЯяΩω中A]]": "a",
}


def _syllables(consonants: str, vowels: str) -> list[str]:
    return [consonant + vowel for consonant in consonants for vowel in vowels]


def _numbers(first: int, last: int) -> list[str]:
    return [str(number) for number in range(first, last + 1)]


# Replacement values to sample for each mask symbol. Any other character in a mask is a literal.
ALPHABETS: dict[str, Sequence[str]] = {
    "9": "0123456789",
    "1": "123456789",
    "2": _numbers(10, 99),
    "3": _numbers(100, 255),
    "o": _numbers(1, 254),
    "a": "abcdefghijklmnopqrstuvwxyz",
    "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "f": "abcdef",
    "F": "ABCDEF",
    "я": "абвгдежзиклмнопрстуфхцчшэюя",
    "Я": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "ω": "αβγδεζηθικλμνξοπρστυφχψω",
    "Ω": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "中": [chr(code) for code in range(0x4E00, 0x4E80)],
    "s": _syllables("bdfghklmnprstv", "aeiou"),
    "S": _syllables("BDFGHKLMNPRSTV", "aeiou"),
    "ж": _syllables("бвгдзклмнпрстф", "аеиоу"),
    "ξ": _syllables("βγδζκλμνπρστφχ", "αειο"),
}


def mention_pattern(text: Column, given_names: Collection[str]) -> Column:
    """Build a regex that matches every PII mention in the text.

    A name is a title or a known given name followed by up to three capitalised words. Each word then matches anywhere
    in the text, so "Anna Smith" also covers a standalone "Smith". Titles, initials and particles are preserved.
    """
    given_name = "|".join(rf"\Q{name}\E" for name in given_names) or _NEVER_MATCH
    title = f"(?:{'|'.join(_TITLES)})"
    name_start = rf"(?:{title}\.?|({given_name})(?! \1{_END}))"
    name_part = rf"(?: \p{{Lu}}\.| (?:{'|'.join(_NAME_PARTICLES)})){{0,2}} (?!{title}{_END}){_CAPITALISED_WORD}{_END}"
    names = F.regexp_extract_all(
        text, F.lit(rf"(?=\p{{Lu}}){_START}{name_start}(?:{name_part}){{1,3}}"), 0
    )
    words = F.array_except(
        F.regexp_extract_all(F.array_join(names, " "), F.lit(_CAPITALISED_WORD), 0),
        F.lit(_TITLES),
    )
    prefix = rf"{_START}(?:{'|'.join(_PATTERNS.values())}|(?=\p{{Lu}})(?:"
    suffix = f")){_END}"
    pattern = F.concat(
        F.lit(prefix), F.concat_ws("|", F.lit(_NEVER_MATCH), words), F.lit(suffix)
    )
    # Every mention is a name or contains a digit or "@". Most texts have none of these, so skip the full scan for them.
    skippable_pattern = F.when(
        ~text.rlike("[0123456789@]"), prefix + _NEVER_MATCH + suffix
    ).otherwise("")
    return F.replace(pattern, skippable_pattern, F.lit(rf"\A{_NEVER_MATCH}"))


def classify_mention(mention: Column, given_names: Collection[str]) -> Column:
    """Return the entity kind, or null for a card number or IBAN with an invalid checksum, which is not replaced."""
    compact = F.regexp_replace(mention, "[ -]", "")
    is_valid = {
        "card": luhn_sum(compact) % 10 == 0,
        "iban": iban_remainder(compact) == 1,
    }
    kind = F.when(mention.isin(*given_names, ""), "given_name")
    for name, pattern in _PATTERNS.items():
        kind = kind.when(
            mention.rlike(rf"\A(?:{pattern})\z"),
            F.when(is_valid.get(name, F.lit(True)), name),
        )
    return kind.otherwise("surname")


def preserved_prefix_length(mention: Column, kind: Column) -> Column:
    """Return the number of leading characters of the mention to leave unchanged."""
    lengths = [
        F.when(kind == name, F.length(F.regexp_extract(mention, pattern, 0)))
        for name, pattern in _PRESERVED_PREFIX_PATTERNS.items()
    ]
    return F.coalesce(*lengths, F.lit(0))


def canonicalize_entity(value: Column, kind: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity."""
    compact = F.regexp_replace(value, "[^0-9A-Z]", "")
    is_case_insensitive = kind.isin("email", *_HEX_KINDS)
    return (
        F.when(kind.isin(*SPACED_KINDS), compact)
        .when(is_case_insensitive, F.lower(value))
        .otherwise(value)
    )


def build_surrogate_template(value: Column, kind: Column) -> Column:
    """Build a surrogate template: a literal ``lead``, a ``mask`` of ``ALPHABETS`` symbols and a literal ``tail``."""

    def template(
        mask: Column, lead: Column = F.lit(""), tail: Column = F.lit("")
    ) -> Column:
        return F.struct(lead.alias("lead"), mask.alias("mask"), tail.alias("tail"))

    def surname_template(
        symbol: str, feminine_pattern: str, feminine: str, masculine: str
    ) -> Column:
        return template(
            F.lit(2 * symbol),
            tail=F.when(value.rlike(feminine_pattern), feminine).otherwise(masculine),
        )

    mask = value
    for char_class, symbol in _MASK_SYMBOLS.items():
        mask = F.regexp_replace(mask, char_class, symbol)
    tld = F.substring_index(value, ".", -1)
    ip_mask = F.array_join(
        F.transform(
            F.split(value, r"\."), lambda octet: F.length(octet).cast("string")
        ),
        ".",
    )
    is_hex = kind.isin(*_HEX_KINDS) | (kind == "secret") & value.rlike(
        r"\A\p{XDigit}++\z"
    )
    street_mask = F.regexp_replace(
        F.regexp_replace(F.overlay(mask, F.lit("1"), 1), r"\S++\z", ""),
        r" \S++",
        " Sss",
    )
    return (
        F.when(
            kind == "email",
            template(F.left(mask, F.length(value) - F.length(tld)), tail=tld),
        )
        .when(is_hex, template(F.translate(mask, "aA", "fF")))
        .when(
            kind == "street_address",
            template(street_mask, tail=F.substring_index(value, " ", -1)),
        )
        .when(kind == "ip_address", template(ip_mask))
        .when(
            kind == "card",
            template(F.substr(mask, F.lit(3)), lead=F.left(value, F.lit(1))),
        )
        .when(
            kind == "iban",
            template(
                F.substr(mask, F.lit(5)),
                lead=F.concat(F.left(value, F.lit(2)), F.lit("00")),
            ),
        )
        .when(
            kind.isin("phone", "national_id"), template(F.overlay(mask, F.lit("1"), 1))
        )
        .when(kind != "surname", template(mask))
        .when(
            value.rlike(r"\A\p{IsCyrillic}"),
            surname_template("ж", r"[ая]\z", "нова", "нов"),
        )
        .when(
            value.rlike(r"\A\p{IsGreek}"),
            surname_template("ξ", r"[^ς]\z", "δάκη", "δάκης"),
        )
        .otherwise(template(F.lit("sss")))
    )


def finalize_surrogate(surrogate: Column, kind: Column) -> Column:
    """Apply check digits (card numbers, IBANs) or capitalisation (surnames) to a rendered template."""
    luhn_digit = F.pmod(-luhn_sum(F.concat(surrogate, F.lit("0"))), F.lit(10))
    return (
        F.when(kind == "card", F.concat(surrogate, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            F.overlay(
                surrogate, F.format_string("%02d", 98 - iban_remainder(surrogate)), 3
            ),
        )
        .when(kind == "surname", F.initcap(surrogate))
        .otherwise(surrogate)
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""
    reversed_digits = F.split(F.reverse(digits), "")
    terms = F.transform(
        reversed_digits, lambda digit, i: digit.try_cast("int") * (1 + i % 2)
    )
    return F.aggregate(
        terms,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    numbers = F.transform(
        F.split(rotated, ""),
        lambda character: F.conv(character, 36, 10).try_cast("int"),
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
