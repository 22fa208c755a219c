"""Parsing JSON text carried in string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The 38 text fields of one recommendation in a request's ``orders`` array,
# in the order the silver struct keeps them.
RECOMMENDATION_FIELDS = (
    "box_insulated",
    "box_insulation_thickness_inches",
    "box_internal_dimensions",
    "box_sku",
    "box_volume",
    "box_volume_usable",
    "box_volume_usable_reduction_factor",
    "carrier_code",
    "carrier_service_code",
    "carrier_time_in_transit",
    "custom_rule_applied",
    "destination_postal_code",
    "dry_ice_volume",
    "estimated_delivery_date",
    "estimated_ship_date",
    "recommendation_rank",
    "line_haul_code",
    "max_temp_f",
    "order_box_id",
    "order_id",
    "order_perishability_id",
    "order_rules_type",
    "order_weight",
    "origin_postal_code",
    "product_dry_ice_volume",
    "product_volume",
    "products",
    "products_unfulfillable_by_facility_total",
    "profile_settings_id",
    "recommendation_configuration_values",
    "recommended_only",
    "refrigerant",
    "saturday_delivery",
    "sunday_delivery",
    "warehouse_code",
    "warehouse_customer_internal_id",
    "weather_impact",
    "weather_impact_total",
)


def text_struct(fields) -> StructType:
    """A struct of nullable string fields, in the given order."""
    return StructType([StructField(name, StringType(), True) for name in fields])


def recommendation_schema(fields=None) -> StructType:
    """The recommendation struct, or the subset of it named by ``fields``.

    Parsing into a subset yields the same value for every kept field, so
    reports that read few fields ask for only those.
    """
    if fields is None:
        return text_struct(RECOMMENDATION_FIELDS)
    wanted = set(fields)
    unknown = wanted - set(RECOMMENDATION_FIELDS)
    if unknown:
        raise ValueError(f"not recommendation fields: {sorted(unknown)}")
    return text_struct([f for f in RECOMMENDATION_FIELDS if f in wanted])


def parse_json_array(col: Column | str, element_schema: StructType) -> Column:
    """JSON text to ``array<struct>``.

    A bare object becomes a one-element array, ``[null]`` an array holding a
    NULL, and text that does not parse as a list of objects gives NULL.
    Number and boolean values land in string fields as their JSON text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, ArrayType(element_schema, True))


def explode_items(df: DataFrame, array_col: str, alias: str, keep: list[str]) -> DataFrame:
    """One row per array element with the ``keep`` columns repeated.

    NULL and empty arrays give no row; a NULL element gives a row whose
    ``alias`` is NULL.  Written with ``posexplode_outer`` rather than
    ``explode``: for ``explode`` the optimizer adds a non-empty filter that
    evaluates the array expression a second time (a second JSON parse when
    the array comes from ``from_json``).  Here NULL and empty arrays give one
    row with a NULL position, which is dropped.
    """
    return (
        df.select(F.posexplode_outer(F.col(array_col)).alias("_position", alias), *keep)
        .where(F.col("_position").isNotNull())
        .drop("_position")
    )


def json_shape(col: Column | str) -> Column:
    """The shape of JSON text as a type string: 'ARRAY<OBJECT<...>>', 'OBJECT<...>',
    'BIGINT', 'VOID' (the literal null) and so on; 'INVALID' when the text is
    not JSON; NULL for NULL.

    Variants refuse repeated keys and very large texts.  What ``from_json``
    still reads as a list of objects, as ``parse_json_array`` does, counts as
    one."""
    c = F.col(col) if isinstance(col, str) else col
    objects = F.when(F.from_json(c, "array<struct<any: string>>").isNotNull(), F.lit("ARRAY<OBJECT<>>"))
    return F.when(c.isNotNull(), F.coalesce(F.schema_of_variant(F.try_parse_json(c)), objects, F.lit("INVALID")))


def json_kind(shape: Column) -> Column:
    """'array', 'object', 'scalar' or 'invalid' from a ``json_shape``; NULL for NULL."""
    return (
        F.when(shape.isNull(), F.lit(None).cast("string"))
        .when(shape == F.lit("INVALID"), F.lit("invalid"))
        .when(shape.startswith("ARRAY"), F.lit("array"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("scalar"))
    )


def json_holds_object(col: Column | str, shape: Column) -> Column:
    """True when JSON text is an object, or a list with at least one object.

    Decided from the shape alone, except for lists whose elements differ in
    type ('ARRAY<VARIANT>'), whose elements are then inspected.
    """
    c = F.col(col) if isinstance(col, str) else col
    items = F.try_variant_get(F.try_parse_json(c), "$", "array<variant>")
    mixed_has_object = F.exists(items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    return (
        F.when(shape.startswith("OBJECT") | shape.startswith("ARRAY<OBJECT"), F.lit(True))
        .when(shape.startswith("ARRAY<VARIANT"), F.coalesce(mixed_has_object, F.lit(False)))
        .otherwise(F.lit(False))
    )


# A JSON number, after any text and whole strings since the last one.  The marks are private-use characters.
NUMBER = r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=[\s,\]}])'
MARKED_NUMBER = '"?\ue000(-?\\d[^\ue000]*)\ue000"?'


def json_texts(col: str) -> Column:
    """The top-level fields of a JSON object as a map of texts; NULL if it can't be read.

    Strings are taken as they are, nested values as JSON text, and numbers as
    written: the parser would turn ``1.50`` into ``1.5``, so it gets them as
    marked strings.
    """
    marked = F.regexp_replace(F.col(col), NUMBER, '$1"\ue000$2\ue000"')
    return F.transform_values(F.from_json(marked, "map<string,string>"), lambda _, v: F.regexp_replace(v, MARKED_NUMBER, "$1"))
