"""Deterministic masking expressions used by the anonymiser.

Every random-looking offset is a seeded hash of the triple's subject, so reruns and
retried tasks produce the same output and all triples of one subject move together.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# characters removed from masked text after the shift
MASK_DELETE = "/#%\\.{}()|:=[]"
# phone digits: 0-6 become 3-9; 7, 8 and 9 are dropped
PHONE_FROM = "0123456789"
PHONE_TO = "3456789"
PHONE_STRIP = r"[+\-() ]"


def subject_offset(subject: Column, modulus: int, seed: int) -> Column:
    """Integer in [0, modulus) fixed by the subject text and the seed."""
    return F.pmod(F.xxhash64(subject, F.lit(seed)), F.lit(modulus)).cast("bigint")


def shift_text(text: Column, shift: int = 3) -> Column:
    """Each UTF-16 unit's code plus ``shift``; codes above 127 written 'u' + upper hex (four digits),
    then the characters of :data:`MASK_DELETE` removed. Characters above U+FFFF have two units."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)

    def unit(code: Column) -> Column:
        shifted = code + F.lit(shift)
        return F.when(shifted <= 127, F.chr(shifted)).otherwise(F.concat(F.lit("u"), F.right(F.concat(F.lit("000"), F.hex(shifted)), F.lit(4))))

    def one(c: Column) -> Column:
        code = F.ascii(c)
        above = code - 0x10000
        pair = F.concat(unit(F.shiftright(above, 10) + 0xD800), unit(above.bitwiseAND(0x3FF) + 0xDC00))
        return F.when(above < 0, unit(code)).otherwise(pair)

    shifted = F.array_join(F.transform(chars, one), "")
    return F.translate(shifted, MASK_DELETE, "")


def mask_phone(text: Column) -> Column:
    """Remove ``+ - ( )`` and spaces, shift digits below 7 by 3, drop 7-9, prefix '+'."""
    return F.concat(F.lit("+"), F.translate(F.regexp_replace(text, PHONE_STRIP, ""), PHONE_FROM, PHONE_TO))
