import json
import time
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from capshare.functions.json_records import select_json_fields, with_json_record
from capshare.functions.names import ascii_fold, name_key
from capshare.functions.parsing import (
    before_comma,
    lenient_int,
    build_page_url,
    pager_total,
    parse_money,
    season_end_year,
    unreadable_money,
)
from capshare.functions.transliteration import (
    PASSPORT_ROMANISATIONS,
    latin_key,
    romanise,
)
from capshare.runtime import create_inline_df


def apply(spark, column_fn, texts):
    df = create_inline_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def assert_cases(spark, column_fn, cases):
    assert apply(spark, column_fn, cases) == cases


def test_before_comma(spark):
    assert_cases(
        spark,
        before_comma,
        {"Ann Lee, Jr., PG": "Ann Lee", " a ": " a ", ", C": "", None: None},
    )


def test_money_parsing(spark):
    amounts = {
        "$1,250,000 ": 1250000,
        "$0": 0,
        " 007": 7,
        "9" * 15: 10**15 - 1,
        "$ 5": 5,
    }
    missing = ["", " ", "$", None]
    malformed = [
        "--",
        "N/A",
        "$1.2M",
        "-5",
        "+5",
        "1 000",
        "9" * 16,
        "5\n",
        "5\xa0",
        "٥",
    ]
    assert_cases(spark, parse_money, amounts | dict.fromkeys(missing + malformed))
    assert_cases(
        spark,
        unreadable_money,
        dict.fromkeys([*amounts, *missing], False) | dict.fromkeys(malformed, True),
    )


def test_strict_parse_money_raises_only_on_malformed_text(spark):
    assert_cases(
        spark,
        lambda text: parse_money(text, strict=True),
        {"$5": 5, "": None, None: None},
    )
    with pytest.raises(PySparkException, match="unreadable amount: --"):
        apply(spark, lambda text: parse_money(text, strict=True), ["--"])


def test_season_end_year(spark):
    invalid = ["early years", "2010-2011", "10-11", "2010-11\n", "", None]
    years = {"2010-11": 2011, "1999-00": 2000, " 1992 ": 1992}
    assert_cases(spark, season_end_year, years | dict.fromkeys(invalid))


def test_lenient_int(spark):
    invalid = ["1.5", "1,000", "$5", "", "9" * 19, "1\xa0", "- 1", None]
    numbers = {"+1": 1, "03": 3, "\t-7\r\n": -7, "9" * 18: 10**18 - 1}
    assert_cases(spark, lenient_int, numbers | dict.fromkeys(invalid))


def test_pager_total(spark):
    invalid = ["2 OF 12", "1 of many", "1 of 1234567", "1 of -2", "1 of", None]
    totals = {"List of pay: 2 of 12": 12, " 7\n": 7, "1 of 0": 0, "1of3": 3}
    assert_cases(spark, pager_total, totals | dict.fromkeys(invalid))


def test_build_page_url_omits_suffix_for_first_page(spark):
    pages_df = create_inline_df(
        spark, [(7, 2019, 1), (7, 2019, 2)], "league long, year int, page int"
    )
    assert [
        url
        for (url,) in pages_df.select(
            build_page_url("league", "year", "page")
        ).collect()
    ] == [
        "https://salaries.example/league/7/year/2019/",
        "https://salaries.example/league/7/year/2019/page/2",
    ]


def test_name_key(spark):
    assert_cases(
        spark,
        name_key,
        {
            "D'Ávo J. O'Brel-Fosk*": "davo_j_obrel-fosk",
            " Æða\xa0 Strauß’ ": "_aeda__strauss_",
            "İLKØ ŁĐÞŒı ẞǾ": "ilko_ldthoei_sso",
            "Андрей Ёлкин": "андрей_ёлкин",
            "*.": "",
            "": "",
            None: None,
        },
    )
    assert_cases(spark, ascii_fold, {"B.J. Marić’": "b.j. maric'"})


def reference_name_key(name):
    decomposed = "".join(
        (
            unicodedata.normalize("NFD", char)
            if "LATIN" in unicodedata.name(char, "")
            else char
        )
        for char in name
    )
    lowered = "".join(
        char for char in decomposed if not "\u0300" <= char <= "\u036f"
    ).lower()
    replacements = dict(zip("ßæœþøđðłı \xa0", "ss ae oe th o d d l i _ _".split()))
    return lowered.translate(str.maketrans(replacements | dict.fromkeys("*.'‘’")))


LETTERS = st.characters(max_codepoint=0x24F) | st.sampled_from("ệǟẞ\u0301\u0308‘’йЖ")


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(LETTERS), min_size=30, max_size=60))
def test_name_key_is_idempotent_and_ignores_unicode_form(spark, names):
    keys = {name: reference_name_key(name) for name in names}
    decomposed = {
        unicodedata.normalize("NFD", n): key for n, key in keys.items() if "й" not in n
    }
    assert_cases(
        spark, name_key, keys | decomposed | {key: key for key in keys.values()}
    )


def test_romanise_transliterates_other_scripts_and_preserves_latin_keys(spark):
    assert_cases(
        spark,
        lambda name: romanise(name_key(name)),
        {
            "Халзак Цервубинг": "halzak_cervubing",
            "Љубо Брунић": "ljubo_brunic",
            "Κέλδος Βρούνας": "keldos_vrounas",
            "Արմեն Տունյան": "armen_tunyan",
            "გიო ბრუნაძე": "gio_brunadze",
            "D'Ávo O'Brel*": "davo_obrel",
            "ケルド・ふじしま": "kerudo_fujishima",
            "한 민정": "han_minjeong",
            "林 大": "林_大",
            None: None,
        },
    )
    assert_cases(
        spark, lambda name: romanise(name, PASSPORT_ROMANISATIONS), {"жох": "zhokh"}
    )


def test_latin_key_handles_context_dependent_characters_in_nfc_and_nfd(spark):
    keys = {
        "Παύλος Ευάγγελος": "pavlos_evangelos",
        "ΕΥΘΥΜΙΟΣ Λουκάς": "efthymios_loukas",
        "きょうへい": "kyouhei",
        "ハットリ・ジョッチ": "hattori_jotchi",
        "ウィファーぴゅ": "wifapyu",
        "Қайрат Əliyev Ħabib": "qairat_aliyev_habib",
        "Келдо Бруназиц": "keldo_brunazits",
        "한 민정": "han_minjeong",
    }
    assert_cases(
        spark,
        latin_key,
        keys | {unicodedata.normalize("NFD", n): k for n, k in keys.items()},
    )


def test_with_json_record_accepts_only_a_single_valid_object(spark):
    # Synthetic records that are deliberately invalid.
    invalid = [
        None,
        "",
        "null",
        "5",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"_seal": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    valid = {
        ' {"a": 1}\n': 1,
        '{"b": {"a": 2}, "A": 3}': None,
        json.dumps({"k" * 70_000: 'v\\":' * 30_000, "a": 4}): 4,
    }
    df = create_inline_df(
        spark, [(text,) for text in [*invalid, *valid]], "text string"
    )
    parsed_df = with_json_record(df, "text", ["a"])
    is_valid_by_text = dict(
        parsed_df.selectExpr("text", "values IS NOT NULL").collect()
    )
    assert is_valid_by_text == dict.fromkeys(invalid, False) | dict.fromkeys(
        valid, True
    )
    valid_df = parsed_df.filter("values IS NOT NULL")
    assert dict(valid_df.selectExpr("text", "int(values.a)").collect()) == valid


def test_large_truncated_json_with_escaped_quotes_is_rejected_quickly():
    start = time.process_time()
    assert select_json_fields('{"name": "' + '\\"' * 500_000, ["name"]) is None
    assert time.process_time() - start < 1
