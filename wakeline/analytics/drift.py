"""Detect schema drift by comparing feed payloads with the declared frame schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    sha2,
    try_element_at,
    try_parse_json,
    when,
)

from wakeline.functions.columns import first_match
from wakeline.functions.frames import FRAME_FIELDS
from wakeline.operators.picking import union_by_name
from wakeline.runtime.scratch import materialize

# Maps Spark type name prefixes to JSON types. All other Spark types are JSON numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "VOID": "null",
    "OBJECT": "object",
}
_QUOTED_NAME_OR_NUMBER_TYPE = (
    r"(`(?:[^`]++|``)*+`)|(?<=: )(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"
)
_LEVELS_PER_PASS = 4


def profile_payload_fields(frames: DataFrame) -> DataFrame:
    """Return the frame count, first and last seen times and drift ``status`` per payload ``path`` and ``json_type``.

    Covers fields at any depth. Frames are grouped by schema first, so only one sample per schema is flattened.
    """
    normalized_schema = regexp_replace(
        schema_of_variant(try_parse_json("raw_payload")),
        _QUOTED_NAME_OR_NUMBER_TYPE,
        "$1",
    )
    schema_samples = frames.groupBy(sha2(normalized_schema, 256).alias("shape")).agg(
        count("*").alias("frames"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
        lit(None).cast("string").alias("path"),
        try_parse_json(F.min("raw_payload")).alias("value"),
    )
    is_object = _json_type("value") == "object"
    levels = [materialize(_flatten_objects(schema_samples))]
    while not (nested_objects := levels[-1].filter(is_object)).isEmpty():
        levels.append(materialize(_flatten_objects(nested_objects)))

    fields = (
        union_by_name(*levels)
        .filter(col("path").isNotNull() & ~is_object)
        .withColumn("json_type", _json_type("value"))
    )
    return (
        fields.drop("value")
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("frames").alias("frames"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("status", _drift_status())
    )


def _flatten_objects(df: DataFrame) -> DataFrame:
    """Explode each object in ``value`` into one row per member, up to ``_LEVELS_PER_PASS`` levels deep."""
    for _ in range(_LEVELS_PER_PASS):
        is_object = col("is_object")
        members = df.sparkSession.tvf.variant_explode_outer(col("object").outer()).toDF(
            "place", "name", "member"
        )
        df = (
            df.withColumn("is_object", _json_type("value") == "object")
            .withColumn("object", when(is_object, col("value")))
            .lateralJoin(members)
            .filter(~is_object | col("name").isNotNull())
            .withColumn(
                "path",
                when(is_object, concat_ws(".", "path", "name")).otherwise(col("path")),
            )
            .withColumn("value", when(is_object, col("member")).otherwise(col("value")))
            .select(*df.columns)
        )
    return df


def _json_type(variant_column: str) -> Column:
    spark_type = regexp_extract(schema_of_variant(variant_column), "^[A-Z]+", 0)
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def _drift_status() -> Column:
    string_paths = [
        field.path for field in FRAME_FIELDS.values() if field.type == "string"
    ]
    expected_type = when(col("path").isin(string_paths), "string").otherwise("number")
    cases = (
        (
            ~col("path").isin([field.path for field in FRAME_FIELDS.values()]),
            "undeclared",
        ),
        (col("json_type").isin(expected_type, "null"), "ok"),
    )
    return first_match(cases, "wrong type")
