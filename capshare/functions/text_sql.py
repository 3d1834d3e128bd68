"""DuckDB SQL equivalents of the text cleaning functions. `{0}` is the input expression."""

NAME_KEY = r"""
replace(regexp_replace(
    replace(replace(replace(replace(translate(
        lower(regexp_replace(
            array_to_string(list_transform(string_split({0}, ''),
                lambda c: if(regexp_matches(c, '\p{{Latin}}'), strip_accents(c), c)), ''),
            '[\x{{300}}-\x{{36F}}]', '', 'g')),
        'øđðłı' || chr(160), 'oddli '), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'þ', 'th'),
    '[*.''‘’]', '', 'g'), ' ', '_')
"""

STRIP_CURRENCY_FORMAT = "trim(regexp_replace({0}, '[$,]', '', 'g'), ' ')"

BEFORE_COMMA = "regexp_replace({0}, ',.*', '', 's')"
