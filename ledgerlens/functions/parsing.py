"""Parsers for the locale-formatted amount and date text of the ledger.

All parsers are native Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM. Each is written as one SQL
expression over a column name, so building a plan costs one call into the
JVM per parsed column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal after the comma has been replaced by a point: optional sign,
# digits with an optional point and digits (or a point and digits), optional
# exponent. Anything else ('nan', 'inf', '1 234.56', '12%', '1d', hex) is junk.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The operation date: YYYY-MM-DD, whatever time or offset follows. The day is
# always the one written; an offset never shifts it.
DAY_ALONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_TEXT = DAY_ALONE + r"([ TZ+-].*)?\z"
# The layouts that the marketplace documents: the date alone, with a time
# ('YYYY-MM-DD HH:MM:SS'), or with 'T', a time and a zone offset.
TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DOCUMENTED_DAY_TEXT = DAY_ALONE + rf"( {TIME}|T{TIME}(Z|[+-][0-9]{{2}}:?[0-9]{{2}}))?\z"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _amount_text(c: str) -> str:
    return f"trim(replace({_name(c)}, ',', '.'))"


def _amount_sql(c: str) -> str:
    t = _amount_text(c)
    return (
        f"CASE WHEN {t} RLIKE {_sql_literal(PLAIN_DECIMAL)} "
        f"AND abs(try_cast({t} AS DOUBLE)) < CAST('Infinity' AS DOUBLE) "
        f"THEN try_cast({t} AS DOUBLE) END"
    )


def _day_text(c: str) -> str:
    return f"nullif(trim({_name(c)}), '')"


def _day_valid_sql(c: str, layout: str = DAY_TEXT) -> str:
    t = _day_text(c)
    return (
        f"coalesce({t} RLIKE {_sql_literal(layout)} "
        f"AND try_cast(substr({t}, 1, 10) AS DATE) IS NOT NULL, false)"
    )


def amount_is_plain(c: str) -> Column:
    """True when the cell reads as a plain decimal under the comma rule."""
    return F.expr(f"coalesce({_amount_text(c)} RLIKE {_sql_literal(PLAIN_DECIMAL)}, false)")


def parse_amount(c: str) -> Column:
    """Parse a comma-decimal amount to DOUBLE; junk, blanks and NULL give NULL.

    Every ',' becomes '.', surrounding spaces go, and the text must be a plain
    decimal; so ``'1,234'`` is 1.234. The result is never NaN or infinite: an
    overflowing exponent is NULL as well.
    """
    return F.expr(_amount_sql(c))


def parse_cents(c: str) -> Column:
    """An amount as a whole number of cents, halves rounded away from zero; read as an exact decimal.

    Texts that :func:`parse_amount` doesn't read give NULL, as do amounts of 10**16 and more.
    """
    t = _amount_text(c)
    return F.expr(f"CASE WHEN {t} RLIKE {_sql_literal(PLAIN_DECIMAL)} THEN CAST(try_cast({t} AS DECIMAL(18,2)) * 100 AS BIGINT) END")


def day_text(c: str) -> Column:
    """The date cell trimmed, with ``''`` turned into NULL."""
    return F.expr(_day_text(c))


def day_is_valid(c: str) -> Column:
    """True for a non-blank cell that starts with a real calendar date."""
    return F.expr(_day_valid_sql(c))


def parse_day(c: str, documented: bool = False) -> Column:
    """Parse the operation date to DATE, keeping the day as written.

    NULL or blank gives NULL. Any other text that doesn't start with a real
    date stops the job with an error naming the bad value. With ``documented``,
    so does any text after the date other than a time in a documented layout.
    """
    t = _day_text(c)
    return F.expr(
        f"CASE WHEN {t} IS NULL THEN CAST(NULL AS DATE) "
        f"WHEN {_day_valid_sql(c, DOCUMENTED_DAY_TEXT if documented else DAY_TEXT)} THEN CAST(substr({t}, 1, 10) AS DATE) "
        f"ELSE CAST(raise_error(concat('malformed date in {c}: ''', {t}, '''')) AS DATE) END"
    )


def try_parse_day(c: str) -> Column:
    """Like :func:`parse_day`, but a malformed value gives NULL instead of an error."""
    t = _day_text(c)
    return F.expr(f"CASE WHEN {_day_valid_sql(c)} THEN CAST(substr({t}, 1, 10) AS DATE) END")


def utc_day(c: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.expr(f"to_date(to_utc_timestamp({_name(c)}, current_timezone()))")


def iso_day_text(c: str, layout: str) -> Column:
    """Dates written in ``layout`` (such as ``dd.MM.yyyy``) as ``YYYY-MM-DD`` text.

    Blank cells stay as they are. Any other text gets a mark before it, so that
    it never reads as a date of another layout.
    """
    day = f"CAST(try_to_timestamp(trim({_name(c)}), {_sql_literal(layout)}) AS DATE)"
    other = f"concat({_sql_literal(f'not {layout}: ')}, {_name(c)})"
    return F.expr(f"CASE WHEN {_day_text(c)} IS NULL THEN {_name(c)} ELSE coalesce(CAST({day} AS STRING), {other}) END")
