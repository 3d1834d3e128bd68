"""Join keys that transliterate non-Latin names to ASCII, so they match Latin-script listings.

Cyrillic, Greek, Armenian, Georgian, Japanese kana and Korean are romanised in the simplified forms
common in passports. Scripts that cannot be transliterated character by character, such as Chinese
or unvowelled Arabic and Hebrew, are left unchanged.
"""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    str_to_map,
    transform,
    try_element_at,
    when,
)

from capshare.functions.names import base_letters, name_key, replace_chars

# Romanisations of lower-case letters in alphabetical order, as letter=romanisation pairs.
LATIN = "ə=a ħ=h ĳ=ij ŀ=l ŋ=ng ŧ=t"
CYRILLIC = """
    а=a ә=a б=b в=v г=g ґ=g ғ=gh д=d ђ=dj е=e є=ie ж=zh җ=zh з=z ѕ=dz и=i і=i ј=j к=k қ=q л=l љ=lj
    м=m н=n ң=ng њ=nj о=o ө=o п=p р=r с=s т=t ћ=c у=u ұ=u ү=u ф=f х=kh ҳ=h һ=h ц=ts ч=ch ҷ=j џ=dz
    ш=sh щ=shch ъ= ы=y ь= э=e ю=iu я=ia
"""
GREEK = """
    α=a β=v γ=g δ=d ε=e ζ=z η=i θ=th ι=i κ=k λ=l μ=m ν=n ξ=x ο=o π=p ρ=r σ=s ς=s τ=t υ=y φ=f χ=ch
    ψ=ps ω=o
"""
ARMENIAN = """
    ա=a բ=b գ=g դ=d ե=e զ=z է=e ը=y թ=t ժ=zh ի=i լ=l խ=kh ծ=ts կ=k հ=h ձ=dz ղ=gh ճ=ch մ=m յ=y
    ն=n շ=sh ո=o չ=ch պ=p ջ=j ռ=r ս=s վ=v տ=t ր=r ց=ts ւ=v փ=p ք=k և=ev օ=o ֆ=f
"""
GEORGIAN = """
    ა=a ბ=b გ=g დ=d ე=e ვ=v ზ=z თ=t ი=i კ=k ლ=l მ=m ნ=n ო=o პ=p ჟ=zh რ=r ს=s ტ=t უ=u ფ=p ქ=k
    ღ=gh ყ=q შ=sh ჩ=ch ც=ts ძ=dz წ=ts ჭ=ch ხ=kh ჯ=j ჰ=h
"""

# Regex rules for characters whose romanisation depends on an adjacent one, applied in this order.
DIGRAPH_RULES = {
    "(?<=[αεη])υ(?=[αβγδεζηιλμνορυω])": "v",
    "(?<=[αεη])υ": "f",
    "(?<=ο)υ": "u",
    "γ(?=[γξχ])": "n",
    "ու": "u",
    "[うウ](?=[ぁぃぇぉァィェォ])": "w",
}

# Kana are romanised from their Unicode names, with these exceptions.
KANA_EXCEPTIONS = {
    "si": "shi",
    "zi": "ji",
    "ti": "chi",
    "di": "ji",
    "tu": "tsu",
    "du": "zu",
    "hu": "fu",
}
KANA_PUNCTUATION = {"・": "_", "ー": ""}

# A small kana is first romanised with a marker, indicating that it replaces the preceding vowel or
# doubles the following consonant. These regex rules then resolve the markers.
JOINS, DOUBLES = "ゃ", "っ"
SMALL_KANA_RULES = {
    f"(sh|ch|j)i{JOINS}y": "$1",
    f"(?<=[b-df-hj-np-tv-z])[aeiou]{JOINS}|{JOINS}": "",
    f"{DOUBLES}ch": "tch",
    f"{DOUBLES}([b-df-hj-np-tv-z]?)": "$1$1",
}

# The three parts of a Korean syllable in the Revised Romanization, in Unicode order.
HANGUL_INITIALS = "g,kk,n,d,tt,r,m,b,pp,s,ss,,j,jj,ch,k,t,p,h"
HANGUL_VOWELS = "a,ae,ya,yae,eo,e,yeo,ye,o,wa,wae,oe,yo,u,wo,we,wi,yu,eu,ui,i"
HANGUL_FINALS = ",k,k,k,n,n,n,t,l,k,m,l,l,l,p,l,m,p,p,t,t,ng,t,t,k,t,p,t"


def _build_kana_map() -> dict[str, str]:
    """Map each kana to its romanisation, in both composed and NFD (base + voicing mark) form."""
    romanisations = {}
    for char in map(chr, range(ord("ぁ"), ord("ヺ") + 1)):
        *qualifiers, syllable = unicodedata.name(char, "unassigned").lower().split()
        if "letter" in qualifiers:
            romanised = KANA_EXCEPTIONS.get(syllable, syllable)
            if "small" in qualifiers and not syllable.startswith("k"):
                romanised = DOUBLES if syllable == "tu" else JOINS + romanised
            romanisations[char] = romanisations[unicodedata.normalize("NFD", char)] = (
                romanised
            )
    return romanisations


def _build_jamo_map() -> dict[str, str]:
    """Map the jamo of decomposed Hangul syllables to their romanisations."""
    start_codes = {
        HANGUL_INITIALS: 0x1100,
        HANGUL_VOWELS: 0x1161,
        HANGUL_FINALS: 0x11A7,
    }
    return {
        chr(code): romanised
        for table, start_code in start_codes.items()
        for code, romanised in enumerate(table.split(","), start_code)
    }


PASSPORT_ROMANISATIONS = {
    **dict(
        pair.split("=")
        for pair in (LATIN + CYRILLIC + GREEK + ARMENIAN + GEORGIAN).split()
    ),
    **_build_kana_map(),
    **KANA_PUNCTUATION,
    **_build_jamo_map(),
}

# For rosters that romanise each of these Cyrillic letters as a single Latin letter.
ROSTER_ROMANISATIONS = PASSPORT_ROMANISATIONS | {"ж": "j", "х": "h", "ц": "c"}


def _romanise_hangul(char: Column) -> Column:
    """Romanise a Hangul syllable by decomposing its code point; return null for anything else."""
    offset = F.ascii(char) - ord("가")
    jamo_indices = {
        HANGUL_INITIALS: offset / 588,
        HANGUL_VOWELS: offset % 588 / 28,
        HANGUL_FINALS: offset % 28,
    }
    parts = [
        get(split(lit(table), ","), index.cast("int"))
        for table, index in jamo_indices.items()
    ]
    return when(char.between("가", "힣"), concat(*parts))


def _apply_regex_rules(text: Column, rules: Mapping[str, str]) -> Column:
    for pattern, replacement in rules.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def romanise(
    key: Column | str, romanisations: Mapping[str, str] = ROSTER_ROMANISATIONS
) -> Column:
    """Transliterate the supported scripts in a `name_key` to ASCII. ASCII keys are unchanged."""
    lookup = str_to_map(
        lit(",".join(f"{old}:{new}" for old, new in romanisations.items()))
    )

    def romanise_token(token: Column) -> Column:
        return coalesce(_romanise_hangul(token), try_element_at(lookup, token), token)

    def romanise_key(key: Column) -> Column:
        normalised = _apply_regex_rules(
            replace_chars(key, base_letters("GREEK", "CYRILLIC")), DIGRAPH_RULES
        )
        tokens = regexp_extract_all(normalised, lit(r"\p{ASCII}+|\P{ASCII}[゙゚]?"), 0)
        romanised = _apply_regex_rules(
            array_join(transform(tokens, romanise_token), ""), SMALL_KANA_RULES
        )
        return when(octet_length(key) == length(key), key).otherwise(romanised)

    # Bind the key to a lambda variable so it is evaluated once, however often it is referenced.
    return get(transform(array(key), romanise_key), 0)


def latin_key(name: Column | str) -> Column:
    """The join key of a name in passport spelling: "Келдо Бруназиц" gives "keldo_brunazits"."""
    return romanise(name_key(name), PASSPORT_ROMANISATIONS)
