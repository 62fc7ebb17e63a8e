"""Cleaning expressions for the raw extracts.

Text loses leading and trailing whitespace in the Unicode sense (tab, no-break space and
the other separators Python's ``str.strip`` removes); an empty result becomes null; case and
inner spaces are kept. Dates are accepted only as a valid ``yyyy-MM-dd`` after trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters stripped from text: ASCII controls \t \n \v \f \r, the file,
# group, record and unit separators \x1c-\x1f, space, next line U+0085, no-break space
# U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium math space U+205F and the
# ideographic space U+3000. Written so that Java and RE2 regex engines read it the same.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITESPACE = "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The same characters as one string, for trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip surrounding Unicode whitespace; blank becomes null.

    btrim with an explicit character set walks the whole text, so text that starts and ends
    with a visible ASCII character, as most does, is kept without it."""
    text = _col(c)
    clean = (text >= "!") & (text < "\x7f") & F.right(text, F.lit(1)).between("!", "~")
    return F.when(clean, text).otherwise(F.nullif(F.btrim(text, F.lit(WHITESPACE_CHARS)), F.lit("")))


def parse_iso_date(c: str | Column) -> Column:
    """A text date as DateType when it is a valid yyyy-MM-dd after trimming, else null.

    The cast rejects impossible days such as 02-30, but takes other shapes too, such as
    2024-1-5. Ten characters with both dashes in place and a digit at the end leave it only
    ISO_DATE. Other text is trimmed first; mapping every digit to 0 and comparing with
    '0000-00-00' is the same test as ISO_DATE, without a regex."""
    raw = _col(c)
    plain = ((F.length(raw) == 10) & (F.substring(raw, 5, 1) == "-") & (F.substring(raw, 8, 1) == "-")
             & F.substring(raw, 10, 1).between("0", "9"))
    text = F.btrim(raw, F.lit(WHITESPACE_CHARS))
    shape = F.translate(text, "0123456789", "0000000000") == F.lit("0000-00-00")
    return F.when(plain, raw.try_cast("date")).when(shape, text.try_cast("date"))


def to_volume(c: str | Column) -> Column:
    """Volume text (millilitres) as decimal(18,4); null when not a number, e.g. 'Unknown'."""
    return clean_text(c).try_cast("decimal(18,4)")


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``, every character written as a \\u escape."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


def clean_text_sql(column: str) -> str:
    """clean_text as a SQL expression over a column name."""
    return (f"CASE WHEN `{column}` >= '!' AND `{column}` < '\\u007f' AND right(`{column}`, 1) BETWEEN '!' AND '~' "
            f"THEN `{column}` ELSE nullif(btrim(`{column}`, {_sql_string(WHITESPACE_CHARS)}), '') END")


def parse_iso_date_sql(column: str) -> str:
    """parse_iso_date as a SQL expression over a column name."""
    text = f"btrim(`{column}`, {_sql_string(WHITESPACE_CHARS)})"
    return (f"CASE WHEN length(`{column}`) = 10 AND substr(`{column}`, 5, 1) = '-' AND substr(`{column}`, 8, 1) = '-' "
            f"AND substr(`{column}`, 10, 1) BETWEEN '0' AND '9' THEN try_cast(`{column}` AS DATE) "
            f"WHEN translate({text}, '0123456789', '0000000000') = '0000-00-00' THEN try_cast({text} AS DATE) END")


def to_volume_sql(column: str) -> str:
    """to_volume as a SQL expression over a column name."""
    return f"try_cast({clean_text_sql(column)} AS DECIMAL(18,4))"
