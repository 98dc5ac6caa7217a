"""Text normalisation for delivered ride columns and fact names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of delivered text: space and tab.
BLANK_CHARS = " \t"

# Leading or trailing characters at or below U+0020 (space, tab, control
# characters), the set a JVM String.trim removes.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c) -> Column:
    """Trim spaces and tabs from both ends; empty text becomes null.

    Trimming a set of characters costs far more than trimming spaces, so only
    text with a tab in it goes that way.
    """
    text = _col(c)
    bare = F.when(F.contains(text, F.lit("\t")), F.trim(text, F.lit(BLANK_CHARS))).otherwise(F.trim(text))
    return F.nullif(bare, F.lit(""))


def jvm_trim(c) -> Column:
    """Remove leading and trailing characters with code points up to U+0020."""
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def is_valid_station(c) -> Column:
    """A usable station name: not null, not blank, not 'unknown' in any case.

    Blankness and the 'unknown' test look at the name with surrounding
    white space and control characters removed; the name itself is otherwise
    compared exactly elsewhere.
    """
    t = jvm_trim(_col(c))
    return _col(c).isNotNull() & (t != F.lit("")) & (F.lower(t) != F.lit("unknown"))


def lower_rider_type(c) -> Column:
    """Rider type folded for grouping: trimmed, lower-cased, null as ''."""
    return F.lower(F.coalesce(jvm_trim(_col(c)), F.lit("")))
