"""Brute-force reference pseudonymizer that tries every substring and combination of valid spans."""

import calendar
import hashlib
import struct
from datetime import date, datetime, timedelta
from functools import cache

import regex
import xxhash

from basketweave.llm.feistel import ALPHABETS, SYMBOL_PATTERN
from basketweave.llm.personal_data import IBAN_LENGTHS, PII_TYPES, PHONE_LENGTHS
from basketweave.llm.pseudonyms import AFTER, BEFORE

_IBAN_LENGTH_BY_COUNTRY = dict(entry.split(":") for entry in IBAN_LENGTHS.split())
_PHONE_LENGTHS_BY_CODE = dict(entry.split(":") for entry in PHONE_LENGTHS.split())
_DATE_FORMATS = [
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%B %d, %Y",
    "%d %B %Y",
]


def strip_punctuation(value: str) -> str:
    """Remove all non-word characters from a value."""
    return regex.sub(r"\W", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in strip_punctuation(value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    iban = strip_punctuation(value)
    number = int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4]))
    return number % 97 == 1 and 2 <= int(iban[2:4]) <= 98


def _parse_date(value: str) -> tuple[date | None, str]:
    for fmt in _DATE_FORMATS:
        try:
            return datetime.strptime(value, fmt).date(), fmt
        except ValueError:
            continue
    return None, ""


def _parse_phone(value: str) -> tuple[str, str, int, int]:
    number = strip_punctuation(value)
    code = next(
        (code for code in _PHONE_LENGTHS_BY_CODE if number.startswith(code)), number[:3]
    )
    return (
        code,
        number[len(code) :],
        *map(int, _PHONE_LENGTHS_BY_CODE.get(code, "5-12").split("-")),
    )


def _is_valid(pii_type: str, value: str) -> bool:
    match pii_type:
        case "card":
            return passes_luhn(value)
        case "iban":
            length = len(strip_punctuation(value))
            return 15 <= length == int(
                _IBAN_LENGTH_BY_COUNTRY.get(value[:2], length)
            ) <= 34 and passes_mod_97(value)
        case "international_phone":
            _, national_number, min_length, max_length = _parse_phone(value)
            return min_length <= len(national_number) <= max_length
        case "date":
            return 1900 <= (_parse_date(value)[0] or date.min).year < 2100
    return True


def find_pii_spans(text: str) -> list[tuple[int, int, str]]:
    """Return the highest-scoring set of non-overlapping PII spans as (start, end, type) tuples."""
    starts, ends = (
        {m.start() for m in regex.finditer(boundary, text)}
        for boundary in (BEFORE, AFTER)
    )
    patterns = {
        pii_type: regex.compile(PII_TYPES[pii_type].pattern) for pii_type in PII_TYPES
    }

    def is_valid_span(pii_type: str, start: int, end: int) -> bool:
        if PII_TYPES[pii_type].open_ended:
            match = patterns[pii_type].fullmatch(text, start, end)
        else:
            match = regex.match(
                f"(?:{PII_TYPES[pii_type].pattern}){AFTER}", text, pos=start
            )
        return (
            bool(match) and match.end() == end and _is_valid(pii_type, text[start:end])
        )

    @cache
    def find_best_spans(start: int) -> tuple[int, int, list]:
        if start >= len(text):
            return 0, 0, []
        candidates = [(find_best_spans(start + 1)[0], 0, find_best_spans(start + 1)[2])]
        for pii_type in PII_TYPES if start in starts else ():
            for end in ends if patterns[pii_type].match(text, start) else ():
                if end > start and is_valid_span(pii_type, start, end):
                    value, (score, _, remaining_spans) = text[
                        start:end
                    ], find_best_spans(end)
                    score += 16 * len(regex.findall(SYMBOL_PATTERN, value))
                    score += 1 if regex.match(r"20\d\d ", value) else 2
                    candidates.append(
                        (score, end, [(start, end, pii_type), *remaining_spans])
                    )
        return max(candidates)

    return [find_best_spans(start) for start in range(len(text), -1, -1)][-1][2]


class ReferencePseudonymizer:
    """Pure-Python reference pseudonymizer keyed by a secret."""

    def __init__(self, secret: str) -> None:
        self._key = hashlib.sha256(secret.encode()).hexdigest()

    def pseudonymized(self, text: str) -> str:
        """Return the text with every PII value replaced by its pseudonym."""
        for start, end, pii_type in reversed(find_pii_spans(text)):
            text = (
                text[:start]
                + getattr(self, f"_{pii_type}")(text[start:end])
                + text[end:]
            )
        return text

    def _permute(self, values: list[int], ranges: list[range], tweak: str) -> list[int]:
        for round_index in range(10):
            fixed_half = ",".join(map(str, values[1 - round_index % 2 :: 2]))
            round_hash = hashlib.sha256(
                f"{self._key}|{tweak}|{round_index}|{len(values)}|{fixed_half}".encode()
            )
            seed = xxhash.xxh64_intdigest(round_hash.hexdigest().encode(), 42)
            for i in range(round_index % 2, len(values), 2):
                (shift,) = struct.unpack(
                    ">q", xxhash.xxh64_digest(struct.pack("<i", i), seed)
                )
                values[i] = ranges[i][
                    (ranges[i].index(values[i]) + shift) % len(ranges[i])
                ]
        return values

    def _scramble(self, text: str, tweak: str) -> str:
        alphabets = [range(ord(first), ord(last) + 1) for first, _, last in ALPHABETS]
        encoded = [
            (alphabet.index(ord(c)), alphabet)
            for c in text
            for alphabet in alphabets
            if ord(c) in alphabet
        ]
        ranks = self._permute(
            [rank for rank, _ in encoded],
            [range(len(alphabet)) for _, alphabet in encoded],
            tweak,
        )
        return self._laid_out(
            text,
            "".join(chr(alphabet[rank]) for rank, (_, alphabet) in zip(ranks, encoded)),
        )

    @staticmethod
    def _laid_out(value: str, symbols: str) -> str:
        replacements = iter(symbols)
        return regex.sub(SYMBOL_PATTERN, lambda _: next(replacements), value)

    def _email(self, value: str) -> str:
        local_part, domain = value.split("@")
        return f"{self._scramble(local_part, domain.lower())}@{domain}"

    def _credential(self, value: str) -> str:
        prefix = regex.match("AKIA|[^=]+=", value)[0]
        return prefix + self._scramble(value[len(prefix) :], "credential")

    def _card(self, value: str) -> str:
        payload = value[0] + self._scramble(value[1:-1], "card")
        return next(
            filter(
                passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10))
            )
        )

    def _iban(self, value: str) -> str:
        account = self._scramble(value[4:], value[:2])
        return next(
            filter(passes_mod_97, (f"{value[:2]}{n:02}{account}" for n in range(100)))
        )

    def _social_security(self, value: str) -> str:
        area, group, serial = map(int, value.split("-"))
        ranges = [range(1, 899), range(1, 100), range(1, 10_000)]
        area, *rest = self._permute(
            [area - (area > 666), group, serial], ranges, "social security"
        )
        return "{:03}-{:02}-{:04}".format(area + (area >= 666), *rest)

    def _american_phone(self, value: str) -> str:
        number = strip_punctuation(value)
        parts = [int(number[-10:-7]), int(number[-7:-4]), int(number[-4:])]
        ranges = [range(200) if code < 200 else range(200, 1000) for code in parts[:2]]
        permuted_parts = self._permute(parts, [*ranges, range(10_000)], "phone")
        return self._laid_out(
            value, "{}{:03}{:03}{:04}".format(number[:-10], *permuted_parts)
        )

    def _international_phone(self, value: str) -> str:
        country_code, national_number, min_length, _ = _parse_phone(value)
        pseudonym = country_code + self._scramble(
            national_number[:min_length], country_code
        )
        for i in range(min_length, len(national_number)):
            pseudonym += self._scramble(
                national_number[i], country_code + national_number[:i]
            )
        return self._laid_out(value, pseudonym)

    def _ip_address(self, value: str) -> str:
        octets = value.split(".")
        ranges = [
            [range(10), range(10, 100), range(100, 256)][len(octet) - 1]
            for octet in octets
        ]
        return ".".join(
            map(str, self._permute(list(map(int, octets)), ranges, "ip address"))
        )

    def _date(self, value: str) -> str:
        def classify_date(day: date) -> tuple[bool, ...]:
            return day.month > 9, day.day > 9, day.day > 12

        parsed, fmt = _parse_date(value)
        if (parsed.month, parsed.day) == (2, 29):
            leap_years = list(filter(calendar.isleap, range(1900, 2100)))
            high, low = self._permute(
                [*divmod(leap_years.index(parsed.year), 7)], [range(7)] * 2, "leap day"
            )
            pseudonym = parsed.replace(year=leap_years[7 * high + low])
        else:
            days = sorted(
                (date(1900, 1, 1) + timedelta(i) for i in range(365)), key=classify_date
            )
            same_class_indices = [
                i
                for i, day in enumerate(days)
                if classify_date(day) == classify_date(parsed)
            ]
            parts = [parsed.year, days.index(parsed.replace(year=1900))]
            year, day_index = self._permute(
                parts, [range(1900, 2100), same_class_indices], "date"
            )
            pseudonym = days[day_index].replace(year=year)
        is_padded = parsed.strftime(fmt) == value and "%B" not in fmt
        return (
            pseudonym.strftime(fmt)
            if is_padded
            else regex.sub(r"\b0", "", pseudonym.strftime(fmt))
        )
