"""Format-preserving encryption of mixed-radix digit arrays, using Spark SQL functions."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from basketweave.llm.frames import bind

_ROUNDS = 10
# Digits and Latin, Greek and Cyrillic letters. Each character is substituted within its own range.
ALPHABETS = (
    "0-9 A-Z a-z À-Ö Ø-Þ à-ö ø-þ Ā-ɏ Α-Ρ Σ-Ω α-ρ σ-ω Ѐ-Џ А-Я а-я ѐ-џ Ḁ-ỿ".split()
)
SYMBOL_PATTERN = f"[{''.join(ALPHABETS)}]"


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network that splits its input into even- and odd-indexed digits."""

    key: str
    inverse: bool

    def permute(self, digits: Column, tweak: Column | str) -> Column:
        """Return the permuted values of a ``digit`` array. The tweak selects the permutation."""
        rounds = lit(sorted(range(_ROUNDS), reverse=self.inverse))

        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1)["value"]
            parts = (lit(tweak), round_num, size(state), array_join(fixed_half, ","))
            digest = sha2(concat_ws("|", lit(self.key), *parts), 256)

            def shift_digit(seed: Column, old: Column, i: Column) -> Column:
                shift = pmod(xxhash64(seed, i), old["radix"]) * (
                    -1 if self.inverse else 1
                )
                value = (
                    pmod(old["value"] - old["low"] + shift, old["radix"]) + old["low"]
                )
                shifted = digit(value, old["low"], old["radix"])
                return when((i + round_num) % 2 == 0, shifted).otherwise(old)

            return bind(
                digest, lambda seed: transform(state, partial(shift_digit, seed))
            )

        initial_state = digits.cast("array<struct<value: int, low: int, radix: int>>")
        return aggregate(rounds, initial_state, apply_round)["value"]

    def scramble(self, text: Column, tweak: Column | str) -> Column:
        """Encrypt or decrypt digits and letters, preserving case and all other characters."""

        def to_digit(code: Column) -> Column:
            bounds = [(ord(first), ord(last)) for first, _, last in ALPHABETS]
            return coalesce(
                *(when(code <= b, digit(code, a, b - a + 1)) for a, b in bounds)
            )

        def permute_chars(codes: Column) -> Column:
            offsets = transform(
                codes, lambda c: digit(c["value"] - c["low"], 0, c["radix"])
            )
            return zip_with(
                codes["low"],
                self.permute(offsets, tweak),
                lambda a, b: _code_point_to_char(a + b),
            )

        codes = transform(
            matches(text, SYMBOL_PATTERN), lambda symbol: to_digit(F.ascii(symbol))
        )
        return replace_symbols(text, bind(codes, permute_chars))

    def scramble_onwards(
        self, number: Column, prefix_len: Column, tweak: Column
    ) -> Column:
        """Apply a prefix-preserving ``scramble`` to a string of digits.

        The first ``prefix_len`` digits form one block. Later digits never affect earlier ones.
        """

        def scramble_part(state: Column, part: Column) -> Column:
            def append_output(output: Column) -> Column:
                next_tweak = concat(state[0], output if self.inverse else part)
                return array(next_tweak, concat(state[1], output))

            return bind(self.scramble(part, state[0]), append_output)

        parts = array_prepend(
            matches(substr(number, prefix_len + 1), r"\d"), left(number, prefix_len)
        )
        return aggregate(
            parts, array(tweak, lit("")).cast("array<string>"), scramble_part
        )[1]


def digit(value: Column, low: Column | int, radix: Column | int) -> Column:
    """Build a digit struct whose value ranges over ``[low, low + radix)``."""
    fields = {"value": value, "low": low, "radix": radix}
    return struct(
        *(lit(field).cast("int").alias(name) for name, field in fields.items())
    )


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a regex, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_symbols(text: Column, symbols: Column) -> Column:
    """Replace the digits and letters in ``text`` with the elements of ``symbols``, in order."""
    parts = zip_with(
        split(text, SYMBOL_PATTERN), symbols, lambda a, b: concat_ws("", a, b)
    )
    return concat_ws("", parts)


def _code_point_to_char(code_point: Column) -> Column:
    return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
