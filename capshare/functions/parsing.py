"""Parse numbers from the text fields of listings and cap files.

Each parser accepts one documented format and returns null for anything else, regardless of the
session's ANSI mode. Patterns end in `\\z` because `$` also matches before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

LISTING_URL = "https://salaries.example/league/%d/year/%d/"


def before_comma(text: Column | str) -> Column:
    """'Keldo Brunazic, Jr., PG' gives 'Keldo Brunazic'. Nothing is trimmed."""
    return substring_index(text, ",", 1)


def _strip_currency_format(text: Column | str) -> Column:
    return trim(replace(replace(text, lit("$")), lit(",")))


def unreadable_money(text: Column | str) -> Column:
    """Flag malformed amounts such as '--' or '$1.2M'. Null or blank is missing, not malformed."""
    return coalesce(~_strip_currency_format(text).rlike(r"\A[0-9]{0,15}\z"), lit(False))


def parse_money(text: Column | str, strict: bool = False) -> Column:
    """Parse '$1,250,000 ' as 1250000. Malformed text returns null, or fails the job if `strict`."""
    digits = _strip_currency_format(text)
    amount = when(digits.rlike(r"\A[0-9]{1,15}\z"), digits.try_cast("bigint"))
    if not strict:
        return amount
    return amount.when(
        digits != "", raise_error(concat(lit("unreadable amount: "), text))
    )


def season_end_year(label: Column | str) -> Column:
    """Return the year a season ends: '2010-11' -> 2011, '1999-00' -> 2000, '1992' -> 1992."""
    label = trim(label)
    first_year = substring(label, 1, 4).try_cast("int")
    return when(label.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), first_year + 1).when(
        label.rlike(r"\A[0-9]{4}\z"), first_year
    )


def lenient_int(text: Column | str) -> Column:
    """Parse an integer such as ' +03 '. Return null for '1.5', '1,000' or any other text."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(r"\A\s*+[+-]?[0-9]{1,18}\s*+\z"), text.try_cast("bigint"))


def pager_total(text: Column | str) -> Column:
    """The number after a pager's last 'of': 'List of pay: 2 of 12' gives 12."""
    tail = substring_index(text, "of", -1)
    return when(tail.rlike(r"\A\s*+[0-9]{1,6}\s*+\z"), tail.try_cast("int"))


def build_page_url(
    league: str, year: str, page: str, template: str = LISTING_URL
) -> Column:
    """Build the URL of a listing page. The first page has no page suffix."""
    suffix = when(col(page) > 1, format_string("page/%d", page)).otherwise("")
    return concat(format_string(template, league, year), suffix)
