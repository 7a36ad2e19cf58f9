"""Jobs that load, profile, encode and extend the product catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.sql import column, extend, text
from shelfmatch.operators import catalog, encoding, spelling
from shelfmatch.operators.one_hot import one_hot
from shelfmatch.operators.staging import stage
from shelfmatch.operators.vectors import explode_features, from_columns
from shelfmatch.plans.shop import ENCODED_COLUMNS, ShopTables
from shelfmatch.session import run_concurrently
from shelfmatch.sources.catalog_csv import (
    IS_MALFORMED,
    RECORD_NO,
    parse_records,
    read_records,
    rejected_records,
)
from shelfmatch.sources.files import Paths
from shelfmatch.sources.replay import replay_catalog
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import (
    CATALOG_COLUMNS,
    CATEGORICAL_COLUMNS,
    DISCARDED_COLUMNS,
)
from shelfmatch.sources.vector_lines import (
    ID_KEY,
    columns_to_json_lines,
    parse_lines,
    vectors_to_json_lines,
)


def prepare_catalog_files(
    spark: SparkSession,
    csv_path: Paths,
    out_dir: str,
    drop: Sequence[str] = DISCARDED_COLUMNS,
    schema: Mapping[str, str] | None = CATALOG_COLUMNS,
    line_sep: str | None = None,
    multi_line: bool = False,
    load: str = "run",
) -> DataFrame:
    """Convert catalog CSV files to label-encoded item vectors with sequential IDs.

    Records with missing values are filtered out before columns are dropped, so a null in a dropped
    column also rejects the record. Writes the unencoded ``items`` and their ``dictionary``, then the codes
    as JSON Lines with IDs (``item_vectors``) and without (``codes``). Returns ``item_vectors`` read back
    from storage. With ``multi_line``, quoted fields may contain line breaks.
    """
    if schema is not None:
        catalog.remaining_columns(schema, drop)
    outputs = Outputs(spark, out_dir)
    products, attributes = _filter_complete_records(
        read_records(spark, csv_path, schema, line_sep, multi_line, drop), outputs
    )
    items_table = outputs.table("items")
    vectors_export = outputs.export("item_vectors", "text")
    _, dictionary = run_concurrently(
        spark,
        lambda: items_table.replace(
            encoding.assign_item_ids(products, RECORD_NO).drop(RECORD_NO), load
        ),
        lambda: stage(encoding.label_dictionary(products, attributes)),
    )
    encoded = encoding.label_encode(items_table.read(), attributes, dictionary)
    run_concurrently(
        spark,
        lambda: outputs.table("dictionary").replace(dictionary.df, load),
        lambda: vectors_export.replace(
            columns_to_json_lines(encoded, attributes), load
        ),
    )
    vector_schema = ", ".join(
        [f"{ID_KEY} bigint", *(f"{column(name)} int" for name in attributes)]
    )
    exported_vectors = spark.read.json(
        vectors_export.folders(), vector_schema, mode="FAILFAST"
    ).withColumnRenamed(ID_KEY, "item_id")
    outputs.export("codes", "text").replace(
        columns_to_json_lines(exported_vectors, attributes, with_id=False), load
    )
    return exported_vectors


def prepare_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop: Sequence[str] = DISCARDED_COLUMNS,
) -> DataFrame:
    """Prepare item vectors from the archived catalog feed, replayed as CSV files."""
    outputs = Outputs(spark, out_dir)
    feed = replay_catalog(spark, data_dir, outputs)
    return prepare_catalog_files(
        spark, feed.paths, outputs.path, drop, line_sep=feed.line_sep
    )


def load_catalog_files(
    spark: SparkSession,
    csv_path: Paths,
    out_dir: str,
    schema: Mapping[str, str] | None = CATALOG_COLUMNS,
    line_sep: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load catalog CSV files into the typed table ``products`` and return every record with its status.

    Unparseable records are quarantined in ``malformed_records`` with their raw text and rejection reason.
    With ``multi_line``, quoted fields may contain line breaks, and each file is read by a single task.
    """
    outputs = Outputs(spark, out_dir)
    records = read_records(spark, csv_path, schema, line_sep, multi_line)
    outputs.set_aside("malformed_records", rejected_records(records, IS_MALFORMED))
    outputs.table("products").replace(
        records.filter(f"NOT {IS_MALFORMED}").drop("csv_text")
    )
    return records.drop("csv_text")


def read_catalog_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived catalog feed, replayed as CSV files, and return every record with its status."""
    outputs = Outputs(spark, out_dir)
    feed = replay_catalog(spark, data_dir, outputs)
    return load_catalog_files(spark, feed.paths, outputs.path, line_sep=feed.line_sep)


def extend_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a CSV batch to the encoded catalog, preserving existing item IDs and label codes.

    The first run bootstraps the catalog from ``products``. Each batch is then appended idempotently,
    labels before items, so a restart between the two writes resumes the same load.
    """
    shop = ShopTables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    dictionary_table = outputs.table("encoded_labels")
    items_table = outputs.table("encoded_items")

    def encode_products(
        products: DataFrame, order_col: str, first_id: int, is_new: bool
    ) -> DataFrame:
        encoded = encoding.label_encode(
            encoding.assign_item_ids(products, order_col, first_id),
            ENCODED_COLUMNS,
            dictionary_table.read(),
        )
        return encoded.selectExpr("item_id", f"{is_new} AS is_new", *ENCODED_COLUMNS)

    if not items_table.exists():
        products = shop.complete_products().select("row_no", *ENCODED_COLUMNS)
        dictionary_table.replace(encoding.label_dictionary(products, ENCODED_COLUMNS))
        items_table.replace(encode_products(products, "row_no", 1, is_new=False))

    # Use a content hash as the load ID so that a duplicate batch is also a no-op.
    load_id = (
        shop.table("catalog_csv")
        .selectExpr("hex(coalesce(bit_xor(xxhash64(record_no, csv_text)), 0))")
        .first()[0]
    )
    if not items_table.holds(load_id):
        records = parse_records(
            shop.table("catalog_csv"), CATALOG_COLUMNS, DISCARDED_COLUMNS
        )
        new_products, _ = _filter_complete_records(stage(records).df, outputs)
        if not dictionary_table.holds(load_id):
            dictionary_table.append(
                encoding.new_labels(
                    dictionary_table.read(), new_products, ENCODED_COLUMNS
                ),
                load_id,
            )
        items_table.append(
            encode_products(
                new_products, RECORD_NO, items_table.read().count() + 1, is_new=True
            ),
            load_id,
        )
    return items_table.read()


def assign_item_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the unencoded item table: complete products, numbered from 1 in file order."""
    products = (
        ShopTables(spark, data_dir)
        .complete_products()
        .select("row_no", *ENCODED_COLUMNS)
    )
    return Outputs(spark, out_dir).publish(
        "numbered_products", encoding.assign_item_ids(products, "row_no")
    )


def label_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the label-to-code mapping needed to decode item vectors."""
    products = ShopTables(spark, data_dir).complete_products()
    return Outputs(spark, out_dir).publish(
        "product_labels", encoding.label_dictionary(products, ENCODED_COLUMNS)
    )


def label_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode complete products and publish them in the vector storage format used by the search jobs."""
    products = (
        ShopTables(spark, data_dir)
        .complete_products()
        .select("row_no", *ENCODED_COLUMNS)
    )
    encoded = encoding.label_encode(
        encoding.assign_item_ids(products, "row_no"), ENCODED_COLUMNS
    )
    return Outputs(spark, out_dir).publish(
        "product_vectors", from_columns(encoded, ENCODED_COLUMNS)
    )


def label_encode_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode all products, including incomplete ones. Missing attributes are omitted from the vectors."""
    products = (
        ShopTables(spark, data_dir).table("products").select("row_no", *ENCODED_COLUMNS)
    )
    return from_columns(
        encoding.label_encode(products, ENCODED_COLUMNS), ENCODED_COLUMNS
    )


def one_hot_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one-hot item vectors with one feature per label, JSON attribute and display category.

    Writes recommender-compatible JSON Lines to ``one_hot_vectors``, then reads them back and returns
    one row per item and feature.
    """
    items = encoding.assign_item_ids(
        ShopTables(spark, data_dir).complete_products(), "row_no"
    )
    vectors_export = Outputs(spark, out_dir).export("one_hot_vectors", "text")
    vectors_export.replace(
        vectors_to_json_lines(
            one_hot(
                items, ENCODED_COLUMNS, ["display_categories"], ["article_attributes"]
            )
        )
    )
    exported_vectors = parse_lines(vectors_export.read().toDF("json_text")).select(
        "item_id", "names", "vals"
    )
    return explode_features(exported_vectors).withColumnRenamed(
        "value", "feature_value"
    )


def unify_catalog_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    attributes: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Publish the catalog with normalized labels, so that case, whitespace and Unicode variants share a code."""
    normalized = stage(
        spelling.normalize_labels(
            ShopTables(spark, data_dir).table("products"), attributes
        )
    ).df
    Outputs(spark, out_dir).publish("unified_products", normalized.drop("n_changed"))
    return normalized.select("row_no", *attributes, "n_changed")


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first ``n`` complete products in file order."""
    return ShopTables(spark, data_dir).complete_products().orderBy("row_no").limit(n)


def value_counts(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count complete products per label for each categorical attribute."""
    return catalog.value_counts(
        ShopTables(spark, data_dir).complete_products(), attributes
    )


def redundant_columns(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Measure functional dependency between attribute pairs. Agreement near 1 indicates a redundant column."""
    return catalog.attribute_agreement(
        ShopTables(spark, data_dir).complete_products(), attributes
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products rejected for missing values per attribute, flagging attributes that are not encoded."""
    report = catalog.missing_values(
        ShopTables(spark, data_dir).table("products"), list(CATALOG_COLUMNS)
    )
    return extend(
        report,
        dropped_later=f"attribute IN ({', '.join(map(text, DISCARDED_COLUMNS))})",
    )


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each attribute in a single pass."""
    return catalog.estimate_cardinality(
        ShopTables(spark, data_dir).complete_products(), list(CATALOG_COLUMNS)
    )


def _filter_complete_records(
    records: DataFrame, outputs: Outputs
) -> tuple[DataFrame, list[str]]:
    """Return the complete records and attribute names from staged input. Quarantine all other records."""
    attributes = records.drop(RECORD_NO, "csv_text", "status").columns
    outputs.set_aside(
        "discarded_records", rejected_records(records, "status <> 'complete'")
    )
    return records.filter("status = 'complete'").drop("csv_text", "status"), attributes
