"""JSON text helpers: change fingerprints and nested columns as JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(payload: Column) -> Column:
    """A fingerprint equal for equal JSON values, whatever the key order or number notation.

    The payload text is expected as written by ``from_json`` into a string field,
    which spells every floating-point number the same way for the same value. The
    variant round trip then sorts object keys at every depth and drops trailing
    zeros of decimals, so ``1`` and ``1.0`` agree. Text that is not a single JSON
    value (the variant parser also rejects duplicate keys) is hashed as it is.
    """
    canonical = F.to_json(F.try_parse_json(payload))
    return F.sha2(F.coalesce(F.concat(F.lit("v:"), canonical), F.concat(F.lit("t:"), payload)), 256)


def json_text(c: Column) -> Column:
    """A nested value as JSON text for a relational copy; NULL stays NULL and null
    members of objects are written, not dropped."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def normalized_json_text(c: Column) -> Column:
    """JSON text rewritten the way ``from_json`` writes a subtree read as a string:
    keys keep their order and every floating-point number is spelled from its
    double value. NULL when the text is not JSON."""
    wrapped = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>")
    return F.get(wrapped, 0)


def is_json_object(body: Column, parsed: Column) -> Column:
    """Whether ``body`` is a JSON object, given what ``from_json`` made of it.

    A field of another type than expected reads as NULL and marks the record as
    corrupt; only then is the text parsed again, without types.
    """
    typed = parsed.isNotNull() & parsed["_corrupt_record"].isNull()
    plain = F.when(typed, F.lit(True)).otherwise(F.from_json(body, "map<string,string>").isNotNull())
    return F.coalesce(body.rlike(r"^\s*\{") & plain, F.lit(False))
