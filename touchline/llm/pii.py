"""Replacing personal data by pseudonyms of the same format.

Each kind of value is validated, ranked among the valid values of its format, and sent through a
keyed permutation. Equal values get equal pseudonyms in every document and task, with no table and
no shuffle, and different values stay different. Whoever holds the key can restore the originals.
"""

import re
import unicodedata
from calendar import monthrange
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import texts, whole_text
from touchline.llm.feistel import Feistel
from touchline.llm.steps import small_batches

# Takes values, their domains and, to get another permutation, a ``context``.
Permute = Callable[..., list]

# The lengths of IBANs by country. They tell where an account ends when other figures follow it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
# The calling codes of one or two digits. All others have three.
SHORT_CALLING_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63"
    " 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
# The usual numbers of digits after a calling code, for the countries that have one.
PHONE_LENGTHS = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 56 61 351 380 420 421",
    10: "1 7 30 44 52 57 90 91",
}

_DIGIT = range(10)
_YEARS = range(1900, 2100)
_CALENDAR = [
    (m, day + 1) for m in range(1, 13) for day in range(monthrange(2000, m)[1])
]
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_PHONE_HEAD = 7


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _refill(value: str, digits: Sequence[int | str]) -> str:
    """A value with other digits between the same separators."""
    supply = iter(digits)
    return "".join(
        str(next(supply)) if character.isdigit() else character for character in value
    )


def luhn_digit(digits: Sequence[int]) -> int:
    """The check digit that follows the other digits of a payment card."""
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[::-2])
    return -(doubled + sum(digits[-2::-2])) % 10


def _card(value: str, permute: Permute) -> str | None:
    network, *account, check = _digits(value)
    if not 11 <= len(account) <= 17 or luhn_digit([network, *account]) != check:
        return None
    digits = [network, *permute(account, [_DIGIT] * len(account))]
    return _refill(value, [*digits, luhn_digit(digits)])


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00" if c != " ")
    return f"{98 - int(number) % 97:02}"


def _iban(value: str, permute: Permute) -> str | None:
    country = value[:2]
    check = value[2:4]
    account = value[4:]
    digits = _digits(account)
    if _iban_check(country, account) != check:
        return None
    account = _refill(account, permute(digits, [_DIGIT] * len(digits)))
    return country + _iban_check(country, account) + account


def _social_security(value: str, permute: Permute) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    domains = [range(1, 899), range(1, 100), range(1, 10_000)]
    area, group, serial = permute([area - (area > 666), group, serial], domains)
    return f"{area + (area >= 666):03}-{group:02}-{serial:04}"


def _calling_code(value: str) -> str:
    digits = "".join(filter(str.isdigit, value))
    if value[0] != "+":
        return digits[:-10]
    return next(
        filter(SHORT_CALLING_CODES.__contains__, (digits[0], digits[:2])), digits[:3]
    )


def _is_usual_phone(value: str) -> bool:
    code = _calling_code(value)
    return (code or "1") in PHONE_LENGTHS.get(
        len(_digits(value)) - len(code), ""
    ).split()


def _phone(value: str, permute: Permute) -> str | None:
    """The calling code stays. Past a head of fixed length, a digit depends only on earlier ones.

    So a number keeps its pseudonym even where a figure after it is taken for its last group.
    """
    digits = _digits(value)
    kept = len(_calling_code(value))
    if not 8 <= len(digits) <= 15:
        return None
    head = digits[kept : kept + _PHONE_HEAD]
    images = digits[:kept] + permute(head, [_DIGIT] * len(head))
    for place in range(len(images), len(digits)):
        # Sorted, as hiding and restoring know the same two beginnings in opposite roles.
        images += permute(
            [digits[place]], [_DIGIT], sorted([digits[kept:place], images[kept:]])
        )
    return _refill(value, images)


def _address(value: str, permute: Permute) -> str | None:
    fields = value.split(".")
    octets = [*map(int, fields)]
    if max(octets) > 255:
        return None
    octets = permute(octets, [_OCTETS[len(str(octet))] for octet in octets])
    return ".".join(
        str(octet).zfill(len(field)) for octet, field in zip(octets, fields)
    )


def _day_class(month: int, day: int) -> tuple[bool, ...]:
    """What any spelling of a day shows: the width of its fields, and whether they could swap."""
    return month < 10, day < 10, day <= 12, month == day


def _exists(year: int, month: int, day: int) -> bool:
    return (
        year in _YEARS and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
    )


def _date(value: str, permute: Permute) -> str | None:
    """A day has one image in all spellings, and 4/7 and 7/4 get mirrored ones.

    So it does not matter whether an ambiguous date has its day or its month first.
    """
    separator = value.lstrip("0123456789")[0]
    fields = value.split(separator)
    numbers = [*map(int, fields)]
    year_at, *others = (0, 1, 2) if len(fields[0]) == 4 else (2, 0, 1)
    month_at, day_at = sorted(others, key=numbers.__getitem__)
    year = numbers[year_at]
    day = (numbers[month_at], numbers[day_at])
    if not _exists(year, *day) or (year_at == 0 and numbers[1] > 12):
        return None
    own = _day_class(*day)
    domains = [
        _YEARS,
        [(m, d) for m, d in _CALENDAR if m <= d and _day_class(m, d) == own],
    ]
    year, day = permute([year, day], domains)
    while not _exists(year, *day):
        year, day = permute([year, day], domains)
    numbers[year_at], (numbers[month_at], numbers[day_at]) = year, day
    return separator.join(
        str(number).zfill(len(field)) for number, field in zip(numbers, fields)
    )


def _folded(character: str) -> str:
    """The small form of a capital that can be told back from it; any other character as it is."""
    small = character.lower()
    return small if len(small) == 1 and small.upper() == character else character


def _alphabet(character: str) -> list[str]:
    """The folded characters of the same kind in the same 128 code points, so mostly one script."""

    def kind(own: str) -> tuple[str, bool]:
        return (
            unicodedata.category(own),
            own.upper() != own and _folded(own.upper()) == own,
        )

    first = ord(character) & ~127
    wanted = kind(character)
    block = map(chr, range(first, first + 128))
    return [
        other for other in block if _folded(other) == other and kind(other) == wanted
    ]


def _email(value: str, permute: Permute) -> str:
    """The letters and digits of the mailbox change, in any script. Case and domain stay."""
    characters = list(value)
    places = [
        place for place, own in enumerate(value.partition("@")[0]) if own.isalnum()
    ]
    folded = [_folded(value[place]) for place in places]
    for place, own, image in zip(
        places, folded, permute(folded, [*map(_alphabet, folded)])
    ):
        characters[place] = image if own == value[place] else image.upper()
    return "".join(characters)


class Format(NamedTuple):
    """A kind of value: its pattern, a rewrite that refuses invalid ones, and what is ``usual``."""

    pattern: re.Pattern
    rewrite: Callable[[str, Permute], str | None]
    usual: Callable[[str], bool] = bool

    def readings(self, line: str) -> list[tuple[int, int]]:
        """Every span that fits the pattern, even within others. Usual, early and long ones lead."""
        spans, position = [], 0
        while match := self.pattern.search(line, position):
            start, end = match.span()
            cuts = [
                end,
                *(cut for cut in range(end - 1, start, -1) if line[cut] in " -"),
            ]
            spans += [
                (start, cut) for cut in cuts if self.pattern.fullmatch(line, start, cut)
            ]
            position = start + 1
        return sorted(spans, key=lambda span: not self.usual(line[slice(*span)]))


def _number(pattern: str, joiners: str = ".-", ending: str = "(?!)") -> re.Pattern:
    """A pattern that is no part of a longer word or joined number, unless an ``ending`` follows."""
    after = rf"(?:(?={ending})|(?!\w|[{joiners}]\d))"
    return re.compile(rf"(?<![\w+])(?<!\d[{joiners}])(?:{pattern}){after}", re.ASCII)


# Earlier kinds win an overlap.
FORMATS = {
    "email": Format(
        re.compile(r"\b[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63}"), _email
    ),
    "iban": Format(
        _number(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?"),
        _iban,
        lambda value: value[:2] in IBAN_LENGTHS.get(len(value.replace(" ", "")), ""),
    ),
    "card": Format(
        _number(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1(?:\d{4}\1)?\d{1,4}|\d{6}\1\d{4,5})",
            ".",
        ),
        _card,
        lambda value: value[0] in "3456" and 14 <= len(_digits(value)) <= 16,
    ),
    "ssn": Format(_number(r"\d{3}-\d\d-\d{4}"), _social_security),
    "ip": Format(_number(r"\d{1,3}(?:\.\d{1,3}){3}"), _address),
    "date": Format(
        _number(r"\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4}", ending=r"T\d"),
        _date,
    ),
    "phone": Format(
        _number(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
        ),
        _phone,
        _is_usual_phone,
    ),
}
_HINT = re.compile("[0-9@]")
_SPANS = "array<struct<start: int, end: int, kind: string>>"
_FOUND = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
)


def _pseudonym(value: str, kind: str, cipher: Feistel, inverse: bool) -> str:
    """The image of a value, or the value itself if it is invalid or has nothing to change."""

    def permute(
        values: Sequence, domains: Sequence[Sequence], context: object = ""
    ) -> list:
        return cipher.permute_fields(values, domains, f"{kind}{context}", inverse)

    return FORMATS[kind].rewrite(value, permute) or value


def _rewrite_line(line: str, cipher: Feistel, inverse: bool) -> tuple[str, list[tuple]]:
    result = list(line)
    unclaimed = list(line)
    found = []
    for kind, form in FORMATS.items():
        for start, end in form.readings("".join(unclaimed)):
            if "\0" in unclaimed[start:end]:
                continue
            if (
                pseudonym := _pseudonym(line[start:end], kind, cipher, inverse)
            ) != line[start:end]:
                result[start:end], unclaimed[start:end] = pseudonym, "\0" * (
                    end - start
                )
                found.append((start, end, kind))
    return "".join(result), sorted(found)


def rewrite_text(
    text: str, cipher: Feistel, inverse: bool = False
) -> tuple[str, list[tuple]]:
    """A text of the same length with pseudonyms, and the start, end and kind of each."""
    lines, found, offset = text.split("\n"), [], 0
    for number, line in enumerate(lines):
        if _HINT.search(line):
            lines[number], spans = _rewrite_line(line, cipher, inverse)
            found += [
                (offset + start, offset + end, kind) for start, end, kind in spans
            ]
        offset += len(line) + 1
    return "\n".join(lines), found


def _restore_spans(
    text: str, spans: list[dict] | None, cipher: Feistel
) -> tuple[str, list]:
    if spans is None:
        return rewrite_text(text, cipher, inverse=True)
    pieces, position = [], 0
    for start, end, kind in map(dict.values, spans):
        pieces += [
            text[position:start],
            _pseudonym(text[start:end], kind, cipher, inverse=True),
        ]
        position = end
    return "".join([*pieces, text[position:]]), spans


def _rewritten(rows: DataFrame, change: Callable[..., tuple[str, list]]) -> DataFrame:
    """Apply a change to the columns after ``doc_id``, which gives the new text and its spans."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, found = zip(
                *map(change, *(column.to_pylist() for column in batch.columns[1:]))
            )
            columns = [
                batch["doc_id"],
                pa.array(text, pa.string()),
                pa.array(found, _FOUND),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text", "spans"])

    return rows.mapInArrow(rewrite, f"doc_id long, text string, spans {_SPANS}")


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """For every row: ``doc_id``, the ``text`` with pseudonyms, and their ``spans`` in code points.

    E-mail addresses, IBANs, payment cards, US social security numbers, IPv4 addresses, numeric
    dates from 1900 to 2099 and phone numbers are replaced, whatever figures stand beside them. A
    pseudonym differs from its value, keeps the length and separators, and passes the same checks.
    Values that fail their check, such as 31 February, are left alone. Null is the empty text, and
    texts of any length are searched whole. Each row is rewritten on its own, be it repeated or
    without an id. Other columns are ignored, and no rows give no rows.
    """
    rows = texts(docs).select("doc_id", "text")
    return _rewritten(rows, partial(rewrite_text, cipher=Feistel(key)))


def restore(docs: DataFrame, key: bytes, spans: str | None = None) -> DataFrame:
    """Undo ``pseudonymize`` with the same key. Given its column of ``spans``, that is exact.

    Otherwise the pseudonyms are searched for. That can go wrong where one of them happens to form
    another valid value together with the figures beside it.
    """
    known = (F.col(spans) if spans else F.lit(None)).cast(_SPANS).alias("spans")
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), known)
    return _rewritten(rows, partial(_restore_spans, cipher=Feistel(key)))
