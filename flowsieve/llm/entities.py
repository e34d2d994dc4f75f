"""PII entity types, with Spark expressions that detect them and generate format-preserving surrogates."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.llm.corpus import bind

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Anna Camille Carmen Claudia Elizabeth Emily Emma Isabel Jane Jennifer Julia Laura Linda "
    "Lucía Maria María Marie Mary Monika Olivia Sabine Sarah Sofia Sophie Susan".split(),
    (
        "Latin",
        "male",
    ): "Antonio Carlos Daniel David François Jacques James Javier John José Juan Jürgen Klaus Luis "
    "Michael Miguel Paul Pedro Peter Pierre Richard Robert Thomas William Wolfgang".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Χρήστος".split(),
}
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra".split()
STREET_WORDS = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()

# A character is replaced by another of the same class, which preserves script, case and the vowel/consonant pattern.
_LOWER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöùúûü",
    "çñ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
)
_LOWER_CLASSES += ("αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ")
_LETTER_CLASSES = (
    digits,
    *_LOWER_CLASSES,
    *(letters.upper() for letters in _LOWER_CLASSES),
)
_CODE_CLASSES = (digits, "abcdef", "ABCDEF", ascii_lowercase[6:], ascii_uppercase[6:])
_GENDERED_ENDING = (
    r"(?<=..)(?:[oe]va?|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ης|ου|[aeoаяαη])$"
)
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Surrogates grow longer after this many collisions, so an unused value exists even when a format is nearly exhausted.
_ATTEMPTS_PER_LENGTH = 12


@dataclass(frozen=True)
class KeyedRandom:
    """Keyed pseudorandom generator for one ``attempt`` at generating an entity's surrogate."""

    digest: Column
    attempt: Column

    def below(self, bound: Column | int, salt: Column | int) -> Column:
        return F.pmod(F.xxhash64(self.digest, F.lit(salt)), F.lit(bound)).cast("int")

    def extension(self, choices: Column) -> Column:
        """Return padding with one random element of ``choices`` per ``_ATTEMPTS_PER_LENGTH`` failed attempts."""
        slots = F.array_repeat(
            F.lit(0), (self.attempt / _ATTEMPTS_PER_LENGTH).cast("int")
        )
        return F.concat_ws(
            "",
            F.transform(
                slots, lambda _, i: choices[self.below(F.size(choices), -9 - i)]
            ),
        )


@dataclass(frozen=True)
class EntityType:
    """Surrogate rules for a PII type. ``identity`` normalizes a mention, ``draw`` generates a surrogate for that value,
    ``spell`` formats it like the original mention, and ``padding`` lengthens it after repeated collisions.
    """

    identity: Callable[[Column], Column]
    draw: Callable[[Column, KeyedRandom], Column]
    spell: Callable[[Column, Column], Column]
    padding: Sequence[str] = digits

    def look_alike(self, normalized: Column, lot: KeyedRandom) -> Column:
        return F.concat(
            self.draw(normalized, lot), lot.extension(_literal_array(self.padding))
        )


@dataclass(frozen=True)
class Detector:
    """Matches a mention as consecutive regexes, each tagged with an entity type, or ``None`` for preserved context.

    If ``checksum`` is given, a match without spaces or dashes must pass it, to avoid false positives on order numbers.
    """

    parts: tuple[tuple[str | None, str], ...]
    checksum: Callable[[Column], Column] | None = None

    @classmethod
    def of(
        cls,
        *parts: tuple[str | None, str],
        checksum: Callable[[Column], Column] | None = None,
    ) -> "Detector":
        return cls(parts, checksum)

    @property
    def pattern(self) -> str:
        return "".join(f"(?:{pattern})" for _, pattern in self.parts)

    def dissect(self, mention: Column) -> Column:
        """Extract the ``kind`` and ``written`` text of each part, or return null if this detector does not match."""
        full_pattern = (
            "^" + "".join(f"({pattern})" for _, pattern in self.parts) + r"\z"
        )
        parts = (
            F.struct(
                F.lit(kind).cast("string").alias("kind"),
                F.regexp_extract(mention, full_pattern, i).alias("written"),
            )
            for i, (kind, _) in enumerate(self.parts, 1)
        )
        is_match = mention.rlike(full_pattern)
        if self.checksum:
            is_match = F.when(
                is_match,
                F.when(mention.rlike("[ -]"), True).otherwise(self.checksum(mention)),
            )
        return F.when(is_match, F.array(*parts))


def dispatch_by_entity_type(
    kind: Column, build_expr: Callable[[EntityType], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(kind == name, build_expr(entity_type))
            for name, entity_type in ENTITY_TYPES.items()
        )
    )


def _literal_array(words: Iterable[str]) -> Column:
    """Build an array by splitting a single literal, which Spark constant-folds, instead of one literal per word."""
    return F.split(F.lit(" ".join(words)), " ")


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _make_scrambler(
    char_classes: Iterable[str], head: str = "^", tail: str = "$"
) -> Callable[[Column, KeyedRandom], Column]:
    """Return a function that randomizes each character within its class, except those matching ``head`` or ``tail``."""

    def scramble(value: Column, lot: KeyedRandom) -> Column:
        def replace_char(char: Column, index: Column, bounds: Column) -> Column:
            char_class = F.get(
                F.filter(
                    _literal_array(char_classes), lambda chars: chars.contains(char)
                ),
                0,
            )
            replacement = F.substring(
                char_class, lot.below(F.length(char_class), index) + 1, 1
            )
            # A letter outside all classes falls back to a nearby code point, which is in the same script.
            nearby_hex = F.lpad(
                F.hex(F.ascii(char).bitwiseXOR(2 * lot.below(3, index) + 2)), 8, "0"
            )
            fallback = F.when(
                char.rlike(r"\p{L}"), F.decode(F.unhex(nearby_hex), "UTF-32")
            )
            return F.coalesce(
                F.when(
                    index.between(bounds[0], bounds[1]),
                    F.coalesce(replacement, fallback),
                ),
                char,
            )

        prefix_length, suffix_length = (
            F.length(F.regexp_extract(value, pattern, 0)) for pattern in (head, tail)
        )
        return bind(
            F.array(prefix_length, F.length(value) - suffix_length - 1),
            lambda bounds: F.concat_ws(
                "",
                F.transform(
                    _split_characters(value), lambda c, i: replace_char(c, i, bounds)
                ),
            ),
        )

    return scramble


def _luhn_remainder(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.reverse(_split_characters(number)), luhn_term),
        F.lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        _split_characters(F.regexp_replace(iban, "^(.{4})(.*)", "$2$1")),
        F.lit(0),
        update_remainder,
    )


def _generate_card_number(number: Column, lot: KeyedRandom) -> Column:
    """Generate a card number with the same major industry identifier and a valid Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
                "string"
            ),
        )

    return bind(
        _make_scrambler([digits], head="^.")(F.left(number, F.length(number) - 1), lot),
        with_check_digit,
    )


def _generate_iban(iban: Column, lot: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def with_check_digits(account: Column) -> Column:
        remainder = _iban_remainder(F.concat(country_code, F.lit("00"), account))
        return F.concat(
            country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    country_code = F.left(iban, F.lit(2))
    return bind(
        _make_scrambler(_CODE_CLASSES)(F.substr(iban, F.lit(5)), lot), with_check_digits
    )


def _generate_ipv4(_: Column, lot: KeyedRandom) -> Column:
    return F.concat_ws(
        ".",
        *(
            lot.below(max_octet, i) + 1
            for i, max_octet in enumerate((223, 254, 254, 254))
        ),
    )


def _generate_name(name: Column, lot: KeyedRandom) -> Column:
    """Replace a known given name with one of the same script and gender, or a double name after repeated collisions.

    Any other name is scrambled, preserving the suffix that marks gender.
    """

    def sample_name(candidates: Column) -> Column:
        second_names = F.transform(
            candidates, lambda candidate: F.concat(F.lit("-"), candidate)
        )
        return F.concat(
            candidates[lot.below(F.size(candidates), 0)], lot.extension(second_names)
        )

    name_lists = F.filter(
        F.array(*map(_literal_array, GIVEN_NAMES.values())),
        lambda names: F.array_contains(names, name),
    )
    scrambled = _make_scrambler(_LETTER_CLASSES, tail=_GENDERED_ENDING)(name, lot)
    padded = F.overlay(
        scrambled, lot.extension(_split_characters(F.lower(scrambled))), 2, 0
    )
    return F.coalesce(
        F.get(F.transform(name_lists, lambda candidates: sample_name(candidates)), 0),
        padded,
    )


def _strip_non_alphanumeric(written: Column) -> Column:
    return F.regexp_replace(written, "[^0-9A-Za-z]", "")


def _match_layout(written: Column, surrogate: Column) -> Column:
    """Format the surrogate with the original mention's spaces, dashes and brackets."""
    separators = F.split(written, "[0-9A-Za-z]")
    return F.concat_ws(
        "",
        F.zip_with(
            separators,
            _split_characters(surrogate),
            lambda sep, c: F.concat_ws("", sep, c),
        ),
    )


def _match_case(written: Column, surrogate: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.concat_ws(
        "",
        F.zip_with(_split_characters(written), _split_characters(surrogate), copy_case),
    )


def _keep_original(written: Column) -> Column:
    return written


def _keep_surrogate(_: Column, surrogate: Column) -> Column:
    return surrogate


ENTITY_TYPES = {
    "email": EntityType(
        F.lower,
        _make_scrambler(_LETTER_CLASSES, tail=r"\.[^.]*$"),
        _match_case,
        ascii_lowercase,
    ),
    "phone": EntityType(
        _strip_non_alphanumeric, _make_scrambler([digits], head="^."), _match_layout
    ),
    "card": EntityType(_strip_non_alphanumeric, _generate_card_number, _match_layout),
    "national_id": EntityType(
        _strip_non_alphanumeric, _make_scrambler([digits]), _match_layout
    ),
    "iban": EntityType(_strip_non_alphanumeric, _generate_iban, _match_layout),
    "ipv4": EntityType(_keep_original, _generate_ipv4, _keep_surrogate),
    "ipv6": EntityType(F.lower, _make_scrambler(_CODE_CLASSES), _match_case),
    "secret": EntityType(
        _keep_original, _make_scrambler(_CODE_CLASSES), _keep_surrogate
    ),
    "street": EntityType(
        _keep_original,
        _make_scrambler(_LETTER_CLASSES, tail=r"\B(?:stra(?:ß|ss)e|gasse)$|$"),
        _keep_surrogate,
    ),
    "name": EntityType(_keep_original, _generate_name, _keep_surrogate, [""]),
}

_GIVEN = rf"(?=\p{{Lu}})(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_PROPER = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}"
_NAME = ("name", _PROPER)
_BETWEEN_NAMES = (None, r" (?:\p{Lu}\. )?")
_NAME_PREFIX = (None, f"{_TITLE}|(?={_GIVEN} )")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_IPV6 = rf"{_HEXTET}(?::{_HEXTET}){{7}}|[23fF][0-9A-Fa-f]{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
_IBAN = (
    r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2}(?: ?\d[0-9A-Z]{3}){1,5}(?: ?\d[0-9A-Z]{0,2})?"
)
_CARD = r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
_SECRET_NAME = r"(?i:pass(?:word|wd)|secret|token|(?:api|access|secret)[_-]?key)"
# After a colon, a value is treated as a secret only if it is quoted or contains a digit.
_ASSIGNMENT = r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,40}\d))"""

DETECTORS = (
    Detector.of(
        (
            "email",
            r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        )
    ),
    Detector.of((None, _SECRET_NAME + _ASSIGNMENT), ("secret", r"""[^\s"',;]{6,}+""")),
    Detector.of((None, "AKIA|ASIA"), ("secret", "[0-9A-Z]{16}")),
    Detector.of(
        (None, "gh[pousr]_|xox[abprs]-|sk[-_]|Bearer "),
        ("secret", r"(?=[\w-]{0,40}\d)[\w-]{20,}+"),
    ),
    Detector.of(("iban", _IBAN), checksum=lambda iban: _iban_remainder(iban) == 1),
    Detector.of(("card", _CARD), checksum=lambda number: _luhn_remainder(number) == 0),
    Detector.of(("national_id", r"\d{3}-\d{2}-\d{4}")),
    Detector.of(("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)")),
    Detector.of(("ipv6", _IPV6)),
    Detector.of(
        (None, r"(?:\+?1[ .-]?)?"),
        ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"),
    ),
    Detector.of(
        (None, r"\+(?:[17]|\d{2,3}?)[ .-]?"),
        ("phone", r"(?:\(\d{1,4}\) ?|\d)(?:[ .-]?\d){6,11}"),
    ),
    Detector.of(
        ("street", rf"\d{{1,5}}(?: {_PROPER}){{1,2}}"),
        (None, f" (?:{'|'.join(STREET_WORDS)})"),
    ),
    Detector.of(
        ("street", r"\p{Lu}\p{Ll}{2,30}(?:stra(?:ß|ss)e|gasse)"),
        (None, r" \d{1,4}[a-z]?"),
    ),
    Detector.of(
        _NAME_PREFIX, _NAME, _BETWEEN_NAMES, ("name", _GIVEN), _BETWEEN_NAMES, _NAME
    ),
    Detector.of(_NAME_PREFIX, _NAME, _BETWEEN_NAMES, _NAME),
    Detector.of((None, _TITLE), _NAME),
)
# A single-word name counts as a mention only if the text also refers to the person by full name or title.
SHORT_NAME = Detector.of(_NAME)

# Mentions start and end at word boundaries. A single lookahead rejects most ordinary words early.
_PLAIN_WORD = r"\p{L}\p{Ll}*+[.,]?+(?:\n| \p{Ll})"
_ANY_DETECTOR = "|".join(detector.pattern for detector in DETECTORS)
WORD_START = r"(?<![\p{L}\d])"
WORD_END = r"(?![\p{L}\d])"
MENTION = f"{WORD_START}(?:(?!{_PLAIN_WORD})|(?=Bearer ))(?:{_ANY_DETECTOR}){WORD_END}"
