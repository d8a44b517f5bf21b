"""Schema definitions for the input datasets and the nested person table."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_BYTES = BinaryType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Composite key that identifies a search.
SEARCH_KEY = ["keywords", "search_index"]

# The search_index value for a search across all departments.
ANY_DEPARTMENT = "All"

PRICE_FIELDS = ["price", "lowest_price", "highest_price"]

PRICE_SCHEMA = _struct_type(amount=_TEXT, currency_code=_TEXT, formatted_price=_TEXT)

ITEM_SCHEMA = _struct_type(
    asin=_TEXT,
    title=_TEXT,
    detail_page_link=_TEXT,
    l_image=_struct_type(url=_TEXT),
    features=ArrayType(_TEXT),
    price=PRICE_SCHEMA,
    lowest_price=PRICE_SCHEMA,
    highest_price=PRICE_SCHEMA,
)

PRODUCT_SCHEMA = _struct_type(
    **{field.name: field.dataType for field in ITEM_SCHEMA} | {"features": _TEXT},
    name=_TEXT,
    host_url=_TEXT,
    host_code=_TEXT,
    host_group=_TEXT,
    host_name=_TEXT,
    product_no=_TEXT,
    main_image=_TEXT,
    version_id=_TEXT,
    product_url=_TEXT,
    nation=_TEXT,
)

PERSON_SCHEMA = StructType(
    [
        StructField("kind", _TEXT),
        StructField("fullName", _TEXT, nullable=False),
        StructField("age", _LONG),
        StructField("gender", _TEXT),
        StructField("phoneNumber", _struct_type(areaCode=_LONG, number=_LONG)),
        StructField("children", ArrayType(_TEXT, containsNull=False)),
    ]
)

DATASET_SCHEMAS = {
    "search_keywords": _struct_type(
        request_id=_LONG, keywords=_TEXT, search_index=_TEXT, slice_index=_LONG
    ),
    "search_results": _struct_type(
        keywords=_TEXT,
        search_index=_TEXT,
        pos=_LONG,
        item=ITEM_SCHEMA,
        fetched_at=_TIME,
    ),
    "stored_products": PRODUCT_SCHEMA,
    "keyword_queue": _struct_type(message_id=_LONG, enqueued_at=_TIME, payload=_TEXT),
    "manifest_lines": _struct_type(line_id=_LONG, line=_TEXT),
    "image_files": _struct_type(filename=_TEXT, content=_BYTES),
    "record_shards": _struct_type(shard_name=_TEXT, content=_BYTES),
    "text_lines": _struct_type(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "person_ids": _struct_type(entry_id=_LONG, record_id=_TEXT),
    "person_feed": _struct_type(line_id=_LONG, payload=_TEXT),
    "search_pages": _struct_type(
        reply_id=_LONG,
        keywords=_TEXT,
        search_index=_TEXT,
        page=_LONG,
        status=_LONG,
        retry_after=_LONG,
        body=_TEXT,
        replied_at=_TIME,
    ),
}

# The service's current result schema, which adds the brand field missing from older recorded results.
BRANDED_RESULTS_SCHEMA = _struct_type(
    **{field.name: field.dataType for field in DATASET_SCHEMAS["search_results"]}
    | {"item": StructType([*ITEM_SCHEMA, StructField("brand", _TEXT)])}
)
