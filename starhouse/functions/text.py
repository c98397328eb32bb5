"""Text expressions: catalogue-style names and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_ONLY = r"^[\x00-\x7F]*$"


# Letters whose built-in mapping gives two characters although a single one exists:
# Greek vowels with iota subscript, and the dotted capital I.
SMALL_IOTA = "".join(map(chr, [*range(0x1F80, 0x1F88), *range(0x1F90, 0x1F98), *range(0x1FA0, 0x1FA8),
                               0x1FB3, 0x1FC3, 0x1FF3]))
CAPITAL_IOTA = "".join(chr(ord(c) + (8 if ord(c) < 0x1FB0 else 9)) for c in SMALL_IOTA)
DOTTED_I = "\u0130"


def _one_to_one(case_fn, s: Column) -> Column:
    """Per-character case mapping that never changes the length.

    A character without a single-character mapping (German sharp s) keeps its
    form.  ASCII text, the usual case, takes the plain built-in.
    """
    single = (SMALL_IOTA, CAPITAL_IOTA) if case_fn is F.upper else (DOTTED_I, "i")
    per_char = F.array_join(F.transform(
        F.split(F.translate(s, *single), ""), lambda c: F.when(F.length(case_fn(c)) == 1, case_fn(c)).otherwise(c)), "")
    return F.when(s.rlike(ASCII_ONLY), case_fn(s)).otherwise(per_char)


def catalogue_name(name: Column, max_chars: int = 255) -> Column:
    """First character upper case, the rest lower case, cut to ``max_chars`` characters."""
    first = _one_to_one(F.upper, F.substring(name, 1, 1))
    rest = _one_to_one(F.lower, F.substring(name, 2, 2_147_483_647))
    return F.substring(F.concat(first, rest), 1, max_chars)


PHONE_FORMAT = "%s-%s-%s"


def normalize_phone(phone: Column) -> Column:
    """``###-###-####`` when the phone holds exactly ten digits (after a +1), else NULL."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when(phone.startswith("+1") & (F.length(digits) == 11),
                      F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) == 10, F.format_string(
        PHONE_FORMAT, F.substring(national, 1, 3), F.substring(national, 4, 3),
        F.substring(national, 7, 4)))


def phone_status(phone: Column, normalized: Column) -> Column:
    """'ok' when already normal, 'fixed' when normalisable, 'invalid' otherwise."""
    return (F.when(normalized.isNull(), "invalid")
            .when(phone == normalized, "ok").otherwise("fixed"))
