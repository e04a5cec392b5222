"""Feature property bags (JSON object text) as typed attribute values.

Properties are parsed twice in the JVM: as ``map<string, variant>`` for each
value's JSON kind and number, and as ``map<string, string>`` for its compact
text.  Both maps keep the keys in document order, which is the attribute order
the profiles report.  NaN, Infinity and -Infinity tokens read as doubles and are
treated as missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANT_MAP = "map<string,variant>"
TEXT_MAP = "map<string,string>"

# JSON kinds reported for a value; numbers split by whether they are whole.
KIND_INTEGER = "integer"
KIND_DOUBLE = "double"
KIND_STRING = "string"
KIND_BOOLEAN = "boolean"
KIND_ARRAY = "array"
KIND_OBJECT = "object"


def variant_map(props: Column) -> Column:
    return F.from_json(props, VARIANT_MAP)


def text_map(props: Column) -> Column:
    return F.from_json(props, TEXT_MAP)


def value_kind(v: Column) -> Column:
    """JSON kind of a variant value; NULL for null, NaN and infinities.

    Numbers count by value: 8.0 and 8e0 are ``integer`` like 8.
    """
    t = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    is_number = t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(is_number, F.when(finite, F.when(F.rint(d) == d, F.lit(KIND_INTEGER)).otherwise(F.lit(KIND_DOUBLE))))
            .when(t == "STRING", F.lit(KIND_STRING))
            .when(t == "BOOLEAN", F.lit(KIND_BOOLEAN))
            .when(t.startswith("ARRAY"), F.lit(KIND_ARRAY))
            .when(t.startswith("OBJECT"), F.lit(KIND_OBJECT)))


def _plain_decimal(d: Column) -> Column:
    """The shortest digits that identify a double, written without an exponent."""
    text = F.abs(d).cast("string")
    digits = F.regexp_replace(F.concat(F.substring(text, 1, 1), F.regexp_extract(text, r"\.([0-9]+)E", 1)), r"0+$", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole_digits = exponent + 1
    expanded = (F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
                .when(F.length(digits) <= whole_digits, F.rpad(digits, whole_digits, F.lit("0")))
                .otherwise(F.concat(F.substring(digits, F.lit(1), whole_digits), F.lit("."),
                                    F.substring(digits, whole_digits + 1, F.length(digits)))))
    return F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")),
                    F.when(text.contains("E"), expanded).otherwise(F.regexp_replace(text, r"\.?0+$", "")))


def number_text(d: Column, raw: Column) -> Column:
    """Shortest decimal text of a number, equal for equal values: whole numbers
    keep all digits of their JSON text ``raw``, others those of the double ``d``."""
    return (F.when(raw.rlike(r"^-?[1-9][0-9]*$"), raw)
            .when(F.abs(d) < F.lit(1e15), F.when(F.rint(d) == d, d.cast("long").cast("string"))
                  .otherwise(_plain_decimal(d)))
            .otherwise(_plain_decimal(d)))


def value_text(kind: Column, v: Column, raw: Column) -> Column:
    """A value as text: strings as they are, numbers in shortest decimal form,
    booleans as True or False, lists and objects as compact JSON."""
    d = F.try_variant_get(v, "$", "double")
    return (F.when(kind == KIND_STRING, raw)
            .when(kind.isin(KIND_INTEGER, KIND_DOUBLE), number_text(d, raw))
            .when(kind == KIND_BOOLEAN, F.when(raw == "true", F.lit("True")).otherwise(F.lit("False")))
            .when(kind.isin(KIND_ARRAY, KIND_OBJECT), raw))


def value_json(kind: Column, v: Column, raw: Column) -> Column:
    """A value as compact JSON text, NULL for null, NaN and infinities."""
    return (F.when(kind == KIND_STRING, F.to_json(v))
            .when(kind.isNotNull(), raw))


def distinct_key(kind: Column, text: Column) -> Column:
    """Equality key of a value: strings exactly, numbers by value, booleans,
    lists and objects by compact JSON text; each kind in its own namespace."""
    return (F.when(kind.isin(KIND_INTEGER, KIND_DOUBLE), F.concat(F.lit("n:"), text))
            .when(kind.isNotNull(), F.concat(F.substring(kind, 1, 1), F.lit(":"), text)))


def clean_variant(v: Column) -> Column:
    """The value with NaN and infinities replaced by NULL."""
    return F.when(v.isNull() | value_kind(v).isNotNull() | ~F.schema_of_variant(v).rlike("^(DOUBLE|FLOAT)"), v) \
        .otherwise(F.lit(None).cast("variant"))


def explode_values(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (feature, top-level property key).

    Columns: the ``keep`` columns, ``pos`` (1-based place in the object),
    ``attribute``, ``kind`` (NULL for a null value), ``num`` (numbers as
    double), ``text`` (value as text), ``json`` (compact JSON of the value)
    and ``vkey`` (equality key for distinct counting).
    """
    keep = keep or ["layer_id", "id"]
    parsed = features.select(*keep, text_map(F.col("properties")).alias("ms"),
                             variant_map(F.col("properties")).alias("mv"))
    zipped = parsed.select(*keep, F.posexplode(F.arrays_zip(
        F.map_keys("ms").alias("attribute"), F.map_values("ms").alias("raw"), F.map_values("mv").alias("v"))))
    base = zipped.select(*keep, (F.col("pos") + 1).alias("pos"), F.col("col.attribute").alias("attribute"),
                         F.col("col.raw").alias("raw"), F.col("col.v").alias("v"))
    with_kind = base.withColumn("kind", value_kind(F.col("v")))
    kind, v, raw = F.col("kind"), F.col("v"), F.col("raw")
    return with_kind.select(
        *keep, "pos", "attribute", "kind",
        F.when(kind.isin(KIND_INTEGER, KIND_DOUBLE), F.try_variant_get(v, "$", "double")).alias("num"),
        value_text(kind, v, raw).alias("text"),
        value_json(kind, v, raw).alias("json"),
        distinct_key(kind, value_text(kind, v, raw)).alias("vkey"))
