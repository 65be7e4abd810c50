"""Messages checked against the registered schema of their schema id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import wire
from ..sources.tables import Catalog
from .retail import messages

# JSON value kinds that each schema type accepts, as patterns; types not listed are not checked.
TYPE_KINDS = {
    "string": "^STRING$",
    "long": r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$",
    "double": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "record": "^OBJECT",
}


def _members(value: Column, prefix: Column) -> Column:
    """Name, value and kind of each member of a JSON object; the kind of null is VOID."""
    return F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), lambda e: F.struct(
        F.concat(prefix, e["key"]).alias("name"), e["value"].alias("value"),
        F.coalesce(F.schema_of_variant(e["value"]), F.lit("VOID")).alias("kind")))


def _breaks(members: Column, declared: Column) -> Column:
    """Fields that break the schema: missing, of another type, or not declared."""
    def problem(field: Column) -> Column:
        kind = F.coalesce(F.get(F.filter(members, lambda m: m["name"] == field["field"]), F.lit(0))["kind"], F.lit("VOID"))
        wrong = F.lit(False)
        for name, pattern in TYPE_KINDS.items():
            wrong = F.when(field["type"] == name, ~kind.rlike(pattern)).otherwise(wrong)
        return F.struct(field["field"].alias("field"), F.when(kind == "VOID", F.when(field["required"], "missing"))
                        .when(wrong, "wrong_type").alias("problem"))

    names = F.transform(declared, lambda f: f["field"])
    extra = F.transform(F.filter(members, lambda m: ~F.array_contains(names, m["name"])),
                        lambda m: F.struct(m["name"].alias("field"), F.lit("undeclared").alias("problem")))
    return F.concat(F.filter(F.transform(declared, problem), lambda p: p["problem"].isNotNull()), extra)


def payload_schema_check(raw: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per message and field that breaks the message's schema; sound messages have none.

    A field ``a.b`` is ``b`` inside the object ``a`` and is looked at only where
    ``a`` is a declared record that holds an object. A message whose schema id
    is not registered for its topic gives one row with an empty field name.
    """
    declared = schemas.groupBy("schema_id", "topic").agg(
        F.collect_set(F.struct("field", "type", "required")).alias("declared"))
    body = messages(raw).filter(wire.decodable()).select(
        "topic", "partition", "offset", wire.schema_id().alias("schema_id"), wire.json_object(wire.body_text()).alias("body"))
    rows = body.join(declared, ["schema_id", "topic"], "left").withColumn("top", _members(F.col("body"), F.lit("")))
    records = F.transform(F.filter("declared", lambda f: f["type"] == "record"), lambda f: f["field"])
    rows = rows.withColumn("records", F.filter("top", lambda m: m["kind"].startswith("OBJECT") & F.array_contains(records, m["name"])))
    inner = F.flatten(F.transform("records", lambda r: _members(r["value"], F.concat(r["name"], F.lit(".")))))
    held = F.transform("records", lambda r: r["name"])
    in_reach = F.filter("declared", lambda f: ~f["field"].contains(".") | F.array_contains(held, F.substring_index(f["field"], ".", 1)))
    rows = rows.withColumns({"members": F.concat("top", inner), "in_reach": in_reach})
    unknown = F.array(F.struct(F.lit("").alias("field"), F.lit("unknown_schema").alias("problem")))
    found = F.when(F.col("declared").isNull(), unknown).otherwise(_breaks(F.col("members"), F.col("in_reach")))
    return rows.select("topic", "partition", "offset", "schema_id", F.explode(found).alias("found")).select(
        "topic", "partition", "offset", "found.field", "schema_id", "found.problem")


def payload_schema_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = Catalog(spark, base_dir)
    return payload_schema_check(tables.retail_messages, tables.message_schemas)
