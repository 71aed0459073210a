"""Flattening landed batches into feed records.

A batch row carries one provider response: a JSON array of records. ``elements`` unnests the
array with its positions (a lateral join done by ``posexplode``, no shuffle); ``records`` keeps
the object elements and reads the four rate fields as text. Both are narrow transformations,
so a scan of the landing log flattens in parallel over its files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.functions import json as J

BATCH_COLUMNS = ("id", "fetched_at", "source")


def elements(batches: DataFrame, *, strict: bool = True, keep=BATCH_COLUMNS) -> DataFrame:
    """One row per array element: the batch columns in ``keep``, ``pos`` and ``element``.

    ``pos`` is the zero-based position in the array, counting every element. An empty array
    or a NULL payload gives no row. A payload that is not an array fails the job when
    ``strict``, and gives no row otherwise.
    """
    array = J.as_array(J.payload_variant("payload"), strict)
    return batches.select(*keep, F.posexplode(array).alias("pos", "element"))


def _field_rows(batches: DataFrame, strict: bool, keep, to_fields) -> DataFrame:
    """Explode each payload into (pos, r) where ``r`` is ``to_fields(element)``.

    The per-element extraction runs inside the generator's input (``transform`` over the
    array), so later filters and projections read the generated struct instead of decoding
    the element again.
    """
    array = J.as_array(J.payload_variant("payload"), strict)
    return batches.select(*keep, F.posexplode(F.transform(array, to_fields)).alias("pos", "r")).where(
        F.col("r").isNotNull()
    )


def records(
    batches: DataFrame, *, strict: bool = True, keep=BATCH_COLUMNS, number_text: bool = False
) -> DataFrame:
    """One row per object element, with the text of its four fields.

    Columns: the batch columns in ``keep``, ``pos``, ``date_text``, ``base_text``,
    ``quote_text`` and ``rate_text``. Text is a string's value or a number's text, NULL for
    JSON null or an absent field; a repeated field gives its last value. Non-object elements
    give no row; extra fields are ignored. ``number_text`` writes an integral decimal rate
    with its ``.0`` (for reports that show the text; typing does not need it).
    """
    if not number_text:
        return _field_rows(batches, strict, keep, J.field_texts).select(
            *keep,
            "pos",
            F.col("r.date").alias("date_text"),
            F.col("r.base").alias("base_text"),
            F.col("r.quote").alias("quote_text"),
            F.col("r.rate").alias("rate_text"),
        )

    def both(element):
        return F.struct(J.field_texts(element).alias("t"), F.try_variant_get(element, "$.rate", "variant").alias("rv"))

    rows = _field_rows(batches, strict, keep, both).where(F.col("r.t").isNotNull())
    return rows.select(
        *keep,
        "pos",
        F.col("r.t.date").alias("date_text"),
        F.col("r.t.base").alias("base_text"),
        F.col("r.t.quote").alias("quote_text"),
        J.number_text(F.col("r.rv"), F.col("r.t.rate")).alias("rate_text"),
    )


def lenient_records(batches: DataFrame, *, keep=BATCH_COLUMNS) -> DataFrame:
    """Records read the way the warehouse build reads them.

    A payload that is not an array gives no rows. Date, base and quote are scalar text (NULL
    when absent, JSON null, an object or an array); ``rate`` is the value as a double, NULL
    when absent, null, nested or not numeric.
    """
    return _field_rows(batches, False, keep, J.field_values).select(
        *keep,
        "pos",
        J.scalar_text(F.col("r.date")).alias("date_text"),
        J.scalar_text(F.col("r.base")).alias("base_text"),
        J.scalar_text(F.col("r.quote")).alias("quote_text"),
        J.scalar_double(F.col("r.rate")).alias("rate"),
    )
