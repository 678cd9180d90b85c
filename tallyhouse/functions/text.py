"""Column expressions for whitespace trimming, customer names and ``;``-delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, btrim, concat, expr, get, lit, split

# The characters that have the Unicode White_Space property, in code-point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LIST_SEPARATOR = ";"


def strip(text: str) -> Column:
    """Trim Unicode whitespace from both ends of a column, given by name or as a SQL expression.

    ``btrim`` decodes the entire string. Skipping it when the first and last bytes are visible
    ASCII nearly halves feed parsing time.
    """
    first_is_visible = f"{text} BETWEEN '!' AND '~'"
    last_is_visible = (
        f"substring(binary({text}), -1) BETWEEN binary('!') AND binary('~')"
    )
    trimmed = f"btrim({text}, '{WHITE_SPACE}')"
    return expr(f"if({first_is_visible} AND {last_is_visible}, {text}, {trimmed})")


def split_list(text: Column | str) -> Column:
    """Split on ``;`` without trimming. Empty items are kept, so an empty string yields one item."""
    return split(text, LIST_SEPARATOR)


def list_length(text: Column | str) -> Column:
    """Return the number of items in a ``;``-delimited list."""
    return array_size(split_list(text)).cast("long")


def split_name(name: str) -> tuple[Column, Column]:
    """Split a name on the first space and trim both parts. A single word has a null last name."""
    first_name, last_name = (
        btrim(get(split(name, " ", 2), i), lit(WHITE_SPACE)) for i in (0, 1)
    )
    return first_name, last_name


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, without trimming."""
    return concat(first_name, lit(" "), last_name)


def name_key(first_name: str = "first_name", last_name: str = "last_name") -> Column:
    """Build the customer lookup key used by loads from the trimmed first and last name."""
    return full_name(strip(first_name), strip(last_name))
