"""Normalised join keys for matching different spellings of a name.

Spark has no Unicode normalisation, so the character mappings are derived once from `unicodedata`
and applied with `translate`. Everything runs in the JVM, without Python UDFs.
"""

import unicodedata
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

COMBINING_MARKS = {chr(code): "" for code in range(0x0300, 0x0370)}

# Lower-case Latin letters without a decomposition, and typographic punctuation.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "ı": "i",
    "‘": "'",
    "’": "'",
    "\N{NO-BREAK SPACE}": " ",
}

KEY_PUNCTUATION = {" ": "_", "*": "", ".": "", "'": ""}

NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


@cache
def base_letters(*scripts: str) -> dict[str, str]:
    """Map each accented letter in `scripts` to the base letter of its NFD decomposition."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0xC0, 0x2200)
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base != letter and unicodedata.name(base, "").startswith(scripts)
    }


def replace_chars(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace each key of `replacements` with its value, which may be empty or multi-character."""
    char_map = {}
    for old, new in replacements.items():
        if len(old) > 1 or len(new) > 1:
            text = replace(text, lit(old), lit(new))
        else:
            char_map[old] = new
    # Sort deletions last: `translate` drops characters beyond the end of its replacement string.
    chars = sorted(char_map, key=lambda char: not char_map[char])
    return translate(text, "".join(chars), "".join(char_map[char] for char in chars))


def ascii_fold(text: Column | str) -> Column:
    """Lower-case the text and fold Latin letters to ASCII. Other scripts are not transliterated."""
    unaccented = replace_chars(text, base_letters("LATIN") | COMBINING_MARKS)
    return replace_chars(lower(unaccented), ASCII_REPLACEMENTS)


def name_key(name: Column | str) -> Column:
    """The join key of a name: "D'Ávo J. O'Brel-Fosk*" gives "davo_j_obrel-fosk"."""
    is_ascii = octet_length(name) == length(name)
    key = when(is_ascii, lower(name)).otherwise(ascii_fold(name))
    for old, new in KEY_PUNCTUATION.items():
        key = replace(key, lit(old), lit(new))
    return key


def normalize_name_key(key: Column | str) -> Column:
    """Normalise separators and strip any name suffix: "_ann__lee-fox_jr" -> "ann_lee_fox"."""
    collapsed = regexp_replace(key, "[-_]+", "_")
    return regexp_replace(collapsed, rf"\A_|(_({'|'.join(NAME_SUFFIXES)}))?_?\z", "")


def extract_name_suffix(key: Column | str) -> Column:
    """Return the suffix that `normalize_name_key` removes, or null if there is none."""
    suffix = regexp_extract(key, rf"[-_]({'|'.join(NAME_SUFFIXES)})[-_]*\z", 1)
    return nullif(suffix, lit(""))


def with_name_key(
    df: DataFrame,
    column: str = "name",
    key: str = "name_key",
    rule: Callable[[str], Column] = name_key,
) -> DataFrame:
    """Drop rows with a null name in `column` and add the name's join key as column `key`."""
    # A nullable key would be computed twice, since Spark adds a null filter before a join.
    return df.filter(isnotnull(column)).withColumn(key, coalesce(rule(column), lit("")))
