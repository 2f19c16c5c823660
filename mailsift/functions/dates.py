"""Extract dates from email bodies and derive calendar columns from the sent timestamp."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal, let
from mailsift.functions.patterns import DIGIT, SPACE, WORD, negative_lookbehind

# Reference date for the days_since column in exports.
EXPORT_DAY = datetime.date(2025, 4, 11)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_MONTH = rf"(?iu:(?:{'|'.join(MONTHS)})[a-z]*+)\.?"
# A digit at the start of a word. Matching the digit first skips the lookbehind for most characters.
_FIRST_DIGIT = DIGIT + negative_lookbehind(WORD + DIGIT)
_YEAR = f"{SPACE}++{DIGIT}{{4}}"

# Supported date formats: 3/14/25, March 14, 2025, 14 March 2025 and 2025-03-14.
DATE_PATTERNS = (
    f"{_FIRST_DIGIT}{DIGIT}?[/-]{DIGIT}{{1,2}}[/-]{DIGIT}{{2,4}}",
    f"{negative_lookbehind(WORD)}{_MONTH}{SPACE}++{DIGIT}{{1,2}},?{_YEAR}",
    f"{_FIRST_DIGIT}{DIGIT}?{SPACE}++{_MONTH}{_YEAR}",
    f"{_FIRST_DIGIT}{DIGIT}{{3}}-{DIGIT}{{2}}-{DIGIT}{{2}}",
)
# Matches part of every supported format. Most bodies fail this check and need only one scan.
_DATE_PREFILTER = f"{DIGIT}(?:[/-]{DIGIT}{{1,2}}[/-]|(?:,|{SPACE}++{_MONTH})?{_YEAR})"


def date_mentions(body: Column) -> Column:
    """Extract all raw date strings from `body`, ordered by format and then by position."""

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all(body, F.lit(f"{pattern}(?!{WORD})"), 0)

    mentions = F.concat(*map(extract_matches, DATE_PATTERNS))
    return F.when(body.rlike(_DATE_PREFILTER), mentions).otherwise(
        collection_literal([])
    )


def parse_mention(mention: Column) -> Column:
    """Parse a string returned by `date_mentions` into a date.

    Numeric dates are read as year-month-day if they start with four digits, and as month-day-year
    otherwise. Two-digit years map to 20xx. Returns null for invalid dates, three-digit years and
    mentions containing non-ASCII letters or digits.
    """
    month = F.array_position(
        collection_literal(MONTHS), F.regexp_extract(F.lower(mention), "[a-z]{3}", 0)
    )

    def to_iso_string(numbers: Column) -> Column:
        first, second, third = (F.get(numbers, position) for position in range(3))
        return (
            F.when(
                F.size(numbers) == 2,
                F.concat_ws("-", second, month.cast("string"), first),
            )
            .when(F.length(first) == 4, F.concat_ws("-", first, second, third))
            .when(F.length(third) == 4, F.concat_ws("-", third, first, second))
            .when(
                F.length(third) == 2,
                F.concat_ws("-", F.concat(F.lit("20"), third), first, second),
            )
        )

    date = let(
        F.regexp_extract_all(mention, F.lit("[0-9]+"), 0), to_iso_string
    ).try_cast("date")
    return F.when(~mention.rlike(rf"[{WORD}&&\P{{ASCII}}]"), date)


def next_mentioned_date(body: Column, today: Column) -> Column:
    """Return the earliest date in `body` on or after `today`, or null if there is none."""
    dates = F.transform(date_mentions(body), parse_mention)
    return F.array_min(F.filter(dates, lambda date: date >= today))


def build_calendar_columns(
    sent_at: Column, export_day: datetime.date = EXPORT_DAY
) -> dict[str, Column]:
    """Derive an export's calendar columns from a wall-clock timestamp, independent of the session time zone."""
    sent_date = sent_at.cast("date")
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    hour = F.hour(sent_at)
    date_text = F.format_string(
        "%d/%d/%02d, %d:%02d %s",
        F.month(sent_date),
        F.dayofmonth(sent_date),
        F.year(sent_date) % 100,
        (hour + 11) % 12 + 1,
        F.minute(sent_at),
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    return {
        "date_text": F.when(sent_at.isNotNull(), date_text),
        "date_only": sent_date,
        "week": F.weekofyear(sent_date),
        "month": F.month(sent_date),
        "year": F.year(sent_date),
        "days_since": F.datediff(F.lit(export_day.isoformat()).cast("date"), sent_date),
    }


def week_start(sent_at: Column) -> Column:
    """Return the Monday of the ISO week containing `sent_at`."""
    sent_date = sent_at.cast("date")
    return F.date_sub(sent_date, F.weekday(sent_date))
