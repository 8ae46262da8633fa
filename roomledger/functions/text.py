"""Text predicates shared by the inventory and reservation rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters str.isspace() accepts: ASCII tab to
# carriage return, the four information separators, space, next line, no-break
# space, Ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | (strip(text) == "")


def whole_number_to_int(text: Column) -> Column:
    """An optionally signed whole number with padding as int; null if not one or out of range."""
    stripped = strip(text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("int"))
