"""PII type definitions: the regex, validator and pseudonymization function for each type.

A valid value is parsed into a list of mixed-radix digits. These are permuted and written back in
the original format with recomputed check digits, which produces another valid value of the same
type.
"""

from calendar import isleap, monthrange
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_format,
    format_string,
    left,
    lit,
    lower,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    try_to_date,
    when,
    year,
)

from basketweave.llm.feistel import (
    SYMBOL_PATTERN,
    FeistelCipher,
    digit,
    matches,
    replace_symbols,
)
from basketweave.llm.frames import bind


@dataclass(frozen=True)
class PiiType:
    """Detection and pseudonymization rules for one type of PII.

    Attributes:
        pattern: Regex that matches candidate values.
        pseudonym: Returns the pseudonym for a valid value.
        is_valid: Validates a candidate when the regex alone is not sufficient.
        open_ended: Whether a candidate may end after any of its character groups.
    """

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    open_ended: bool = False


# European IBAN lengths (ISO 13616). Validation for other countries relies on the check digits.
IBAN_LENGTHS = (
    "AD:24 AL:28 AT:20 BA:20 BE:16 BG:22 CH:21 CY:28 CZ:24 DE:22 DK:18 EE:20 ES:24 FI:18 FO:18 "
    "FR:27 GB:22 GI:23 GL:18 GR:27 HR:21 HU:28 IE:22 IS:26 IT:27 LI:21 LT:20 LU:20 LV:21 MC:27 "
    "MD:24 ME:22 MK:19 MT:31 NL:18 NO:15 PL:28 PT:25 RO:24 RS:22 SE:24 SI:19 SK:24 SM:27 TR:26 "
    "UA:29"
)
# Common calling codes (ITU-T E.164) with the min and max length of the national number.
PHONE_LENGTHS = (
    "7:10-10 20:8-10 27:9-9 30:10-10 31:9-9 32:8-9 33:9-9 34:9-9 36:8-9 39:6-11 40:9-9 41:9-9 "
    "43:6-13 44:9-10 45:8-8 46:7-9 47:8-8 48:9-9 49:6-11 52:10-11 54:10-11 55:10-11 61:9-9 "
    "64:8-10 65:8-8 81:9-10 82:8-10 86:10-11 90:10-10 91:10-10 351:9-9 353:7-9 380:9-9 420:9-9"
)
# For any other number, the first three digits are treated as the calling code.
_DEFAULT_PHONE_LENGTHS = "5-12"

_FIRST_YEAR, _YEARS = 1900, 200
_LEAP_YEARS = list(filter(isleap, range(_FIRST_YEAR, _FIRST_YEAR + _YEARS)))
# Permuting within a class preserves the digit counts and whether the day could parse as a month.
_DAY_CLASSES = [
    [
        100 * month + day
        for month, day in product(months, days)
        if day <= monthrange(1900, month)[1]
    ]
    for months in (range(1, 10), range(10, 13))
    for days in (range(1, 10), range(10, 13), range(13, 32))
]
_DATE_FORMATS = [
    "yyyy-MM-dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
]


def _map_lookup(mapping: str, key: Column) -> Column:
    return try_element_at(str_to_map(lit(mapping), lit(" ")), key)


def _strip_non_alphanumeric(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Za-z]", "")


def _laid_out(value: Column, unformatted: Column) -> Column:
    return replace_symbols(value, matches(unformatted, SYMBOL_PATTERN))


def _luhn_check_digit(payload: Column) -> Column:
    def luhn_term(x: Column, i: Column) -> Column:
        return when(i % 2 == 0, x * 2 - when(x > 4, 9).otherwise(0)).otherwise(x)

    terms = transform(matches(reverse(payload), r"\d").cast("array<int>"), luhn_term)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast(
        "string"
    )


def _card_payload(value: Column) -> Column:
    return regexp_replace(value, r"\D|\d$", "")


def _is_valid_card(value: Column) -> Column:
    return value.endswith(_luhn_check_digit(_card_payload(value)))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""
    account = cipher.scramble(substr(_card_payload(value), lit(2)), "card")
    payload = concat(left(value, lit(1)), account)
    return _laid_out(
        value, bind(payload, lambda digits: concat(digits, _luhn_check_digit(digits)))
    )


def _build_iban(country: Column, account: Column) -> Column:
    def mod97_step(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    symbols = matches(concat(account, country, lit("00")), SYMBOL_PATTERN)
    remainder = aggregate(symbols, lit(0), mod97_step)
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _is_valid_iban(value: Column) -> Column:
    country = left(value, lit(2))
    iban = _strip_non_alphanumeric(value)
    length = F.length(iban)
    length_ok = coalesce(
        length == _map_lookup(IBAN_LENGTHS, country), length.between(15, 34)
    )
    return length_ok & (iban == _build_iban(country, substr(iban, lit(5))))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code."""
    country = left(value, lit(2))
    account = substr(_strip_non_alphanumeric(value), lit(5))
    return _laid_out(
        value, bind(cipher.scramble(account, country), partial(_build_iban, country))
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. Valid area numbers are 1 to 899, excluding 666."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    area_rank = area - (area > 666).cast("int")
    digits = array(
        digit(area_rank, 1, 898), digit(group, 1, 99), digit(serial, 1, 9999)
    )
    return bind(
        cipher.permute(digits, "social security"),
        lambda parts: format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        ),
    )


def _pseudonymize_us_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a US number, keeping any country code. Valid area/exchange codes are 200-999."""

    def encode(code: Column) -> Column:
        return when(code >= 200, digit(code, 200, 800)).otherwise(digit(code, 0, 200))

    number = _strip_non_alphanumeric(value)
    area, exchange, line = (
        substring(number, start, length).cast("int")
        for start, length in ((-10, 3), (-7, 3), (-4, 4))
    )
    parts = cipher.permute(
        array(encode(area), encode(exchange), digit(line, 0, 10_000)), "phone"
    )
    country = left(number, F.length(number) - 10)
    pseudonym = bind(
        parts, lambda p: format_string("%s%03d%03d%04d", country, p[0], p[1], p[2])
    )
    return _laid_out(value, pseudonym)


def _parse_phone_number(value: Column) -> tuple[Column, Column, Column]:
    """Return the calling code, the national number and its allowed [min, max] length."""
    codes = "|".join(entry.partition(":")[0] for entry in PHONE_LENGTHS.split())
    code, national = (
        regexp_extract(_strip_non_alphanumeric(value), f"^({codes}|...)(.*)", i)
        for i in (1, 2)
    )
    lengths = coalesce(_map_lookup(PHONE_LENGTHS, code), lit(_DEFAULT_PHONE_LENGTHS))
    return code, national, split(lengths, "-").cast("array<int>")


def _is_valid_international_phone(value: Column) -> Column:
    _, national, lengths = _parse_phone_number(value)
    return F.length(national).between(lengths[0], lengths[1])


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize all but the calling code. Over-matched trailing digits don't affect the rest."""
    code, national, lengths = _parse_phone_number(value)
    return _laid_out(
        value, concat(code, cipher.scramble_onwards(national, lengths[0], code))
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def encode_octet(octet: Column) -> Column:
        under_100 = when(octet < 10, digit(octet, 0, 10)).when(
            octet < 100, digit(octet, 10, 90)
        )
        return under_100.otherwise(digit(octet, 100, 156))

    octets = transform(split(value, r"\.").cast("array<int>"), encode_octet)
    return array_join(cipher.permute(octets, "ip address"), ".")


def _is_valid_date(value: Column) -> Column:
    date = coalesce(*(try_to_date(value, fmt) for fmt in _DATE_FORMATS))
    return year(date).between(_FIRST_YEAR, _FIRST_YEAR + _YEARS - 1)


def _permute_date(date: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within its class. The 49 leap days form their own, as two base-7 digits."""
    mmdd = lit(sum(_DAY_CLASSES, []))
    leap_years = lit(_LEAP_YEARS)
    day_idx = array_position(mmdd, 100 * F.month(date) + F.day(date)) - 1
    bounds = pairwise(accumulate(map(len, _DAY_CLASSES), initial=0))
    day_digit = coalesce(
        *(when(day_idx < hi, digit(day_idx, lo, hi - lo)) for lo, hi in bounds)
    )
    regular_date = bind(
        cipher.permute(
            array(digit(year(date), _FIRST_YEAR, _YEARS), day_digit), "date"
        ),
        lambda p: make_date(p[0], (mmdd[p[1]] / 100).cast("int"), mmdd[p[1]] % 100),
    )
    leap_idx = array_position(leap_years, year(date)) - 1
    leap_date = bind(
        cipher.permute(
            array(digit(leap_idx / 7, 0, 7), digit(leap_idx % 7, 0, 7)), "leap day"
        ),
        lambda p: make_date(leap_years[7 * p[0] + p[1]], lit(2), lit(29)),
    )
    return when(day_idx >= 0, regular_date).otherwise(leap_date)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the parsed date rather than its text, so it maps consistently across formats."""
    dates = {fmt: try_to_date(value, fmt) for fmt in _DATE_FORMATS}

    def render(date: Column) -> Column:
        return coalesce(
            *(when(d.isNotNull(), date_format(date, f)) for f, d in dates.items())
        )

    return bind(
        bind(coalesce(*dates.values()), lambda date: _permute_date(date, cipher)),
        render,
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws("@", cipher.scramble(local_part, lower(domain)), domain)


def _pseudonymize_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a credential, preserving its prefix, such as ``AKIA`` or ``password=``."""
    prefix = regexp_extract(value, f"^(?:AKIA|{_SECRET_LABEL})", 0)
    return concat(
        prefix, cipher.scramble(substr(value, F.length(prefix) + 1), "credential")
    )


_LETTERS = r"0-9\p{IsLatin}\p{IsGreek}\p{IsCyrillic}̀-ͯ"
_EMAIL_LOCAL_PART = rf"(?<![{_LETTERS}])[{_LETTERS}][{_LETTERS}_.%+-]{{0,63}}+"
_DOMAIN = rf"(?:[{_LETTERS}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SECRET_LABEL = "(?i:password|passwd|secret|token|api_key) ?= ?"
# A secret ends at its closing quote, or else before whitespace, markup or the next assignment.
_SECRET = (
    r""""[^"\n]{8,}+(?=")|'[^'\n]{8,}+(?=')|"?(?:(?![&;,]\w{1,40}=|</)[^\s"]){8,}+"""
)

PII_TYPES = {
    "email": PiiType(f"{_EMAIL_LOCAL_PART}@{_DOMAIN}", _pseudonymize_email),
    "card": PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
        _is_valid_card,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)",
        _pseudonymize_iban,
        _is_valid_iban,
        open_ended=True,
    ),
    "social_security": PiiType(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn
    ),
    "american_phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?: ?\d{3}){2} ?\d{4}",
        _pseudonymize_us_phone,
    ),
    "international_phone": PiiType(
        r"\+[2-9](?:[ -]?\d){7,14}",
        _pseudonymize_international_phone,
        _is_valid_international_phone,
        open_ended=True,
    ),
    "ip_address": PiiType(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ip_address),
    "date": PiiType(
        rf"\d{{4}}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|{_MONTH} \d\d?, |\d\d? {_MONTH} )\d{{4}}",
        _pseudonymize_date,
        _is_valid_date,
    ),
    "credential": PiiType(
        rf"AKIA[0-9A-Z]{{16}}|{_SECRET_LABEL}(?:{_SECRET})", _pseudonymize_credential
    ),
}
