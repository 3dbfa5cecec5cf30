"""Schemas for all warehouse inputs."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a raw sale row, in the order in which both sources export them.
SALE_COLUMNS = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# All columns except the exporter's row number arrive as strings and are cast permissively later.
TEXT_COLUMNS = SALE_COLUMNS[1:]

# Source A writes a blank as null. Source B writes it as '' (0 for the id) and has no nulls.
SOURCE_A = "a"
SOURCE_B = "b"
SOURCES = (SOURCE_A, SOURCE_B)

SALE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *(StructField(name, StringType()) for name in TEXT_COLUMNS),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("source", StringType()),
        *SALE_SCHEMA,
    ]
)

EXPORT_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("source", StringType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

# Keys of a restored star schema: one record per row across all of its tables.
RESTORED_KEY_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("table_name", StringType()),
        StructField("row_key", LongType()),
        *(
            StructField(f"{target}_id", LongType())
            for target in "date customer seller product store pet_type category supplier".split()
        ),
    ]
)
