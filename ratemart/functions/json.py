"""Column expressions over JSON payloads, evaluated JVM-side with Spark's VARIANT type.

Payloads arrive as JSON text. ``parse_json`` turns them into VARIANT values once per batch;
every field is then read with ``variant_get``/``try_variant_get``, which stay inside
whole-stage code generation. Repeated keys resolve to their last value because the session
sets ``spark.sql.variant.allowDuplicateKeys``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemart.schemas import RECORD_FIELDS

_TEXT_STRUCT = "struct<" + ",".join(f"{name}:string" for name in RECORD_FIELDS) + ">"
_VARIANT_STRUCT = "struct<" + ",".join(f"{name}:variant" for name in RECORD_FIELDS) + ">"


def payload_variant(payload: Column | str = "payload") -> Column:
    """Parse JSON text into a VARIANT; NULL stays NULL, malformed JSON fails the job."""
    return F.parse_json(F.col(payload) if isinstance(payload, str) else payload)


def as_array(value: Column, strict: bool) -> Column:
    """The payload's array elements as ``array<variant>``.

    Strict: a value that is not an array fails the job (the landing log never holds one).
    Lenient: a non-array gives NULL, so it contributes no rows.
    """
    if strict:
        return F.variant_get(value, "$", "array<variant>")
    return F.try_variant_get(value, "$", "array<variant>")


def field_texts(element: Column) -> Column:
    """Struct of the four record fields as text, NULL when the element is not an object.

    A string gives its value, a number its text, JSON null or absence NULL, and a nested
    object or array its JSON text.
    """
    return F.try_variant_get(element, "$", _TEXT_STRUCT)


def field_values(element: Column) -> Column:
    """Struct of the four record fields as VARIANT, NULL when the element is not an object."""
    return F.try_variant_get(element, "$", _VARIANT_STRUCT)


def is_nested(value: Column) -> Column:
    """True when a VARIANT holds an object or an array."""
    kind = F.schema_of_variant(value)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def scalar_text(value: Column) -> Column:
    """Text of a scalar VARIANT; NULL for JSON null, absence, objects and arrays."""
    return F.when(~is_nested(value), F.try_variant_get(value, "$", "string"))


def scalar_double(value: Column) -> Column:
    """A scalar number, or a string holding one, as a double; NULL otherwise."""
    return F.try_variant_get(value, "$", "double")


def number_text(value: Column, text: Column) -> Column:
    """A field's text with a JSON decimal written the way JSON readers print numbers: a
    number with a fraction part that is integral (``0.0``, ``100.000``) keeps one ``.0``,
    which the VARIANT encoding's normalised decimal drops."""
    decimal_kind = F.schema_of_variant(value).startswith("DECIMAL")
    return F.when(decimal_kind & ~text.contains("."), F.concat(text, F.lit(".0"))).otherwise(text)


def is_object(element: Column) -> Column:
    """True when an array element is a JSON object."""
    return field_texts(element).isNotNull()


def record_array(payload: Column | str = "payload", *, strict: bool = False) -> Column:
    """The payload's elements as an array of field-text structs (NULL for non-objects).

    Per-batch statistics are array expressions over this column, so they need no explode
    and no shuffle.
    """
    return F.transform(as_array(payload_variant(payload), strict), field_texts)


def canonical_json(payload: Column | str = "payload") -> Column:
    """The payload's JSON value as normalised text: no insignificant whitespace, object keys
    in one fixed order, repeated keys resolved to their last value, numbers in one form.
    Two payloads with equal JSON values give equal text."""
    return F.to_json(payload_variant(payload))


def payload_digest(payload: Column | str = "payload") -> Column:
    """SHA-256 of the canonical JSON text: a fixed-size stand-in for the payload's value in
    joins and groupings, so hundreds of kilobytes of payload never cross a shuffle."""
    return F.sha2(canonical_json(payload), 256)
