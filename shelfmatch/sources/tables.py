"""The shop's input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Product attributes and their types, in catalog CSV column order.
CATALOG_COLUMNS = {
    "product_name": "string",
    "brand": "string",
    "gender": "string",
    "age_group": "string",
    "category": "string",
    "article_type": "string",
    "colour": "string",
    "season": "string",
    "occasion": "string",
    "model_year": "int",
    "price": "double",
    "article_attributes": "string",
    "display_categories": "string",
}

# Attributes not used as features: age_group is redundant with gender, and the other two are free text.
DISCARDED_COLUMNS = ("age_group", "article_attributes", "display_categories")

# Attributes whose values come from a set of labels.
CATEGORICAL_COLUMNS = (
    "brand",
    "gender",
    "age_group",
    "category",
    "article_type",
    "colour",
    "season",
    "occasion",
)

# Features present in nearly every item vector.
CORE_FEATURES = (
    "brand",
    "gender",
    "category",
    "article_type",
    "colour",
    "season",
    "occasion",
    "model_year",
    "price",
    "fabric",
)

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"

SCHEMAS = {
    "catalog_csv": "record_no bigint, csv_text string",
    "products": "row_no bigint, "
    + ", ".join(f"{name} {dtype}" for name, dtype in CATALOG_COLUMNS.items()),
    "item_vectors": "item_id bigint, features array<struct<feature: string, feature_value: double>>",
    "vector_lines": "line_no bigint, json_text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "shoppers": "user_id bigint, joined_at timestamp",
    "ratings": RATINGS_SCHEMA,
    "rating_events": f"event_id bigint, {RATINGS_SCHEMA}, rated_at timestamp, received_at timestamp",
    "rec_requests": f"request_id bigint, {RATINGS_SCHEMA}, requested_at timestamp",
    "similar_requests": "request_id bigint, item_id bigint, requested_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
