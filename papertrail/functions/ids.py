"""Record identifiers: catalogue IDs arrive as URLs and are kept as their last path segment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space plus the four separator
# controls U+001C..U+001F; Spark's trim only removes the space character.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def py_strip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP, "")


def non_empty(c: Column) -> Column:
    """True when the value is neither NULL nor the empty string (blanks count as present)."""
    return c.isNotNull() & (c != F.lit(""))


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def short_id(c: Column) -> Column:
    """Last path segment after trailing slashes are dropped; '' and NULL give NULL.

    ``https://x.org/keywords/a-b//`` gives ``a-b``; ``W1`` stays ``W1``.
    """
    # ``c`` stands here once: it is often costly, and a filter would compute it for each mention.
    return F.try_element_at(F.filter(F.split(c, "/"), lambda part: part != F.lit("")), F.lit(-1))


def short_id_list(c: Column) -> Column:
    """Each element reduced by :func:`short_id`, in order, NULLs dropped; NULL list gives []."""
    reduced = F.transform(F.coalesce(c, F.array().cast("array<string>")), short_id)
    return F.filter(reduced, lambda x: x.isNotNull())
