"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

REGISTRY = T.StructType(
    [
        T.StructField("accession_key", T.LongType()),
        T.StructField("acc_id", T.StringType()),
        T.StructField("prefix_part", T.StringType()),
        T.StructField("numeric_part", T.LongType()),
        T.StructField("namespace_key", T.IntegerType()),
        T.StructField("object_key", T.LongType()),
        T.StructField("object_type_key", T.IntegerType()),
        T.StructField("is_private", T.IntegerType()),
        T.StructField("is_preferred", T.IntegerType()),
        T.StructField("created_by_key", T.IntegerType()),
        T.StructField("modified_by_key", T.IntegerType()),
        T.StructField("creation_date", T.DateType()),
        T.StructField("modification_date", T.DateType()),
    ]
)
REGISTRY_COLUMNS = [f.name for f in REGISTRY.fields]

NAMESPACES = T.StructType(
    [
        T.StructField("namespace_key", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

OBJECT_TYPES = T.StructType(
    [
        T.StructField("object_type_key", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_key", T.IntegerType()),
        T.StructField("login", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

ID_FEED = T.StructType(
    [
        T.StructField("ext_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("query_term", T.StringType()),
        T.StructField("xml", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("ext_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("organism", T.StringType()),
        T.StructField("tax_id", T.IntegerType()),
        T.StructField("has_profiles", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

RUN_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ext_id", T.StringType()),
        T.StructField("rule", T.IntegerType()),
        T.StructField("accession_key", T.LongType()),
        T.StructField("object_key", T.LongType()),
    ]
)

# Table name in the input folder -> declared schema.
TABLES = {
    "accession": REGISTRY,
    "logical_db": NAMESPACES,
    "object_type": OBJECT_TYPES,
    "load_user": USERS,
    "id_feed": ID_FEED,
    "search_response": RESPONSES,
    "gene_catalog": CATALOG,
    "load_run": LOAD_RUNS,
    "run_line": RUN_LINES,
}
