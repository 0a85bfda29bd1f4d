"""Column layout of the shop's sale records and the column groups of each entity.

A sale record is one flat row of 50 export columns: the sale itself plus the buyer,
the clerk, the product, the store and the supplier it involved.  The staging table
adds where and when the record arrived (``source_file``, ``received_at``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)

# The 50 export columns in the fixed order of the shop's CSV exports, with their types.
# The three date columns arrive as M/d/yyyy text and are parsed after the scan.
EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", RATING),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

EXPORT_COLUMNS: list[str] = [name for name, _ in EXPORT_FIELDS]
DATE_COLUMNS: list[str] = ["sale_date", "product_release_date", "product_expiry_date"]

# Staging adds the export file a record came from and when it landed.
STAGING_FIELDS: list[tuple[str, T.DataType]] = EXPORT_FIELDS + [
    ("source_file", T.StringType()),
    ("received_at", T.TimestampType()),
]
STAGING_COLUMNS: list[str] = [name for name, _ in STAGING_FIELDS]


def export_schema(dates_as_text: bool = True) -> T.StructType:
    """The fixed 50-column export schema; dates are text unless ``dates_as_text`` is False."""
    fields = []
    for name, dtype in EXPORT_FIELDS:
        if name in DATE_COLUMNS and not dates_as_text:
            dtype = T.DateType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def staging_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])


def typed_record_schema() -> T.StructType:
    """Schema of a typed landed record: the 50 columns with parsed dates plus its file."""
    return T.StructType(export_schema(dates_as_text=False).fields
                        + [T.StructField("source_file", T.StringType(), True)])


# Attribute groups of each entity, in the order the star schema keeps them.
CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_weight", "product_color",
    "product_size", "product_brand", "product_material", "product_description",
    "product_rating", "product_reviews", "product_release_date", "product_expiry_date",
]
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

FACT_COLUMNS = [
    "id", "customer_id", "seller_id", "product_id", "store_id", "supplier_id",
    "sale_date", "sale_quantity", "sale_total_price",
]
