"""String expressions: store-collation keys, search terms and CSV records."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store compares names and emails ignoring case and accents.
STORE_COLLATION = "UNICODE_CI_AI"

# Letters whose stroke counts as an accent, though Unicode does not take it apart.
STROKED = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}


def store_key(col) -> Column:
    """A column that compares, groups and joins ignoring case and accents."""
    return F.collate(F.col(col) if isinstance(col, str) else col, STORE_COLLATION)


@functools.cache
def _accented() -> tuple[str, str]:
    """Characters that are an ASCII letter or digit with marks or in another form, and what they stand for; then lone marks."""
    letters, marks = {}, []
    for c in map(chr, range(0x80, 0x20000)):
        if unicodedata.combining(c):
            marks.append(c)
            continue
        base = "".join(b for b in unicodedata.normalize("NFKD", c) if not unicodedata.combining(b)).lower()
        base = STROKED.get(base, base)
        if len(base) == 1 and base.isascii() and base.isalpha():
            letters[c] = base
        elif unicodedata.decimal(c, None) is not None:
            letters[c] = str(unicodedata.decimal(c))
    return "".join([*letters, *marks]), "".join(letters.values())


def plain_text_key(col) -> Column:
    """A plain string that is equal for texts which differ in case or accents of Latin letters only.

    For places that need binary keys, such as a stream's state; elsewhere use :func:`store_key`.
    """
    return F.translate(F.lower(F.col(col) if isinstance(col, str) else col), *_accented())


def has_wildcard(term: str) -> bool:
    """Whether a search term holds a '%' or '_' wildcard."""
    return "%" in term or "_" in term


def term_matches(col, term: str | None) -> Column:
    """Search-term match: the text contains the term.

    Inside a term ``%`` stands for any run of characters and ``_`` for one
    character.  Matching ignores case; a term without wildcards also ignores
    accents.  An empty term matches everything.  Other characters, the
    backslash included, match themselves.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not term:
        return F.lit(True)
    if has_wildcard(term):
        escaped = term.replace("\\", "\\\\")
        return c.ilike(f"%{escaped}%")
    return F.contains(store_key(c), F.lit(term))


# One CSV field, read the way Python's csv module reads a line.  A field
# starting with a quote is quoted: inside it a doubled quote is one quote and
# commas are data; an unclosed quote runs to the end of the line; text after
# the closing quote is kept.  Any other field runs to the next comma, quotes
# included.  Possessive quantifiers keep the split unique: no backtracking
# into a different reading of the quotes.
_CSV_FIELD = r'("(?:[^"]|"")*+(?:"[^,]*+)?|(?:[^",][^,]*+)?)'
CSV_THREE_FIELDS = r"\A" + _CSV_FIELD + "," + _CSV_FIELD + "," + _CSV_FIELD + r"\z"


def csv_field(raw: Column) -> Column:
    """Value of one raw CSV field: unquote a quoted field, else keep it verbatim."""
    quoted = r'\A"((?:[^"]|"")*+)(?:"(.*))?\z'
    return F.when(
        raw.startswith('"'),
        F.concat(F.replace(F.regexp_extract(raw, quoted, 1), F.lit('""'), F.lit('"')),
                 F.regexp_extract(raw, quoted, 2)),
    ).otherwise(raw)


def parse_csv_record(value: Column) -> Column:
    """Parse a line as exactly three CSV fields.

    Returns ``struct(f0, f1, f2)`` or null when the line is not exactly three
    fields (a blank line is not).  Empty fields are ``''``, never null.
    """
    ok = value.rlike(CSV_THREE_FIELDS)
    fields = [csv_field(F.regexp_extract(value, CSV_THREE_FIELDS, i)) for i in (1, 2, 3)]
    return F.when(ok, F.struct(fields[0].alias("f0"), fields[1].alias("f1"), fields[2].alias("f2")))


def utc_iso_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` of a timestamp in UTC, whatever the session's time zone.

    Built from epoch seconds, so no local wall-clock time (and no daylight
    saving gap or overlap) is involved.
    """
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    of_day = F.pmod(secs, F.lit(86400))
    days = ((secs - of_day) / F.lit(86400)).cast("int")
    hours = ((of_day - F.pmod(of_day, F.lit(3600))) / F.lit(3600)).cast("int")
    of_hour = F.pmod(of_day, F.lit(3600))
    minutes = ((of_hour - F.pmod(of_hour, F.lit(60))) / F.lit(60)).cast("int")
    seconds = F.pmod(of_hour, F.lit(60)).cast("int")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"), F.lit("T"), two(hours), F.lit(":"),
                    two(minutes), F.lit(":"), two(seconds), F.lit("Z"))
