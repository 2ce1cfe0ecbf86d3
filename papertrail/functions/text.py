"""Text columns: abstracts from inverted indexes, page ranges, title keys and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrail.functions.ids import non_empty, py_strip

_WS_RUN = r"(?U)[\s\x1c-\x1f]+"


def abstract_tokens(index: Column) -> Column:
    """Words of a word-to-positions map ordered by position, then by word (binary).

    Every (word, position) pair is one token; gaps in the positions close up.
    """
    pairs = F.flatten(
        F.transform(
            F.map_entries(index),
            lambda e: F.transform(
                F.filter(F.coalesce(e["value"], F.array().cast("array<int>")), lambda p: p.isNotNull()),
                lambda p: F.struct(p.alias("pos"), e["key"].alias("word")),
            ),
        )
    )
    return F.transform(F.array_sort(pairs), lambda t: t["word"])


def abstract_text(index: Column) -> Column:
    """Abstract text joined by single spaces; NULL when the index holds no word."""
    tokens = abstract_tokens(index)
    return F.when(F.size(tokens) > 0, F.array_join(tokens, " "))


def page_range(first: Column, last: Column) -> Column:
    """``first-last`` when both are non-empty (even if equal), else the non-empty one."""
    return (
        F.when(non_empty(first) & non_empty(last), F.concat(first, F.lit("-"), last))
        .when(non_empty(first), first)
        .when(non_empty(last), last)
    )


def normalized_title(title: Column) -> Column:
    """White-space runs collapsed to one space, stripped, lower-cased; NULL for NULL or ''."""
    return F.when(non_empty(title), F.lower(py_strip(F.regexp_replace(title, _WS_RUN, " "))))


def title_key(title: Column) -> Column:
    """The normalized title reduced to the characters a-z and 0-9."""
    return F.regexp_replace(normalized_title(title), "[^a-z0-9]", "")


def normalized_name(c: Column) -> Column:
    """The unique-key form of a name: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(c))


def type_code(c: Column) -> Column:
    """Venue type code: stripped and lower-cased; '' or blank gives NULL."""
    v = F.lower(py_strip(c))
    return F.when(v != F.lit(""), v)


def type_label(code: Column) -> Column:
    """Display label of a type code: hyphens to spaces, then every letter that starts
    the text or follows a non-letter upper-cased and all other letters lower-cased."""
    chars = F.split(F.translate(code, "-", " "), "")

    def is_letter(ch):
        return ch.rlike(r"^\p{L}$")

    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~is_letter(F.get(chars, i - 1)), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(code.isNotNull(), F.array_join(cased, ""))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, the unit of NVARCHAR limits."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def contributor_names(authors: Column) -> Column:
    """Ordered names of registry contributors: ``given family`` from the non-empty
    parts, else ``name``; blank results are dropped; a NULL list gives []."""
    def one(a):
        parts = F.filter(F.array(a["given"], a["family"]), lambda p: non_empty(p))
        joined = py_strip(F.concat_ws(" ", parts))
        return F.when(joined != F.lit(""), joined).otherwise(a["name"])

    empty = F.array().cast("array<struct<given:string,family:string,name:string>>")
    names = F.transform(F.coalesce(authors, empty), one)
    return F.filter(names, lambda n: n.isNotNull() & (py_strip(n) != F.lit("")))
