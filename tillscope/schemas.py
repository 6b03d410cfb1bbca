"""Explicit schemas for the retail tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(8, 3)
MONEY = DecimalType(20, 4)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the named columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


PURCHASE_SCHEMA = build_schema(
    invoice_number=STRING,
    stock_code=STRING,
    detail=STRING,
    quantity=INT,
    invoice_date=TIMESTAMP,
    unit_price=PRICE,
    customer_id=LONG,
    country=STRING,
)

# Purchase lines as they appear in exported files: the date is an unparsed month-first string.
LOADED_PURCHASE_SCHEMA = build_schema(
    invoice_number=STRING,
    stock_code=STRING,
    detail=STRING,
    quantity=INT,
    invoice_date_str=STRING,
    unit_price=PRICE,
    customer_id=LONG,
    country=STRING,
)

# Maximum length, in characters, of each string column in the purchase table.
PURCHASE_TEXT_LIMITS = {
    "invoice_number": 10,
    "stock_code": 20,
    "detail": 1000,
    "invoice_date_str": 30,
    "country": 20,
}

STAGED_PURCHASE_SCHEMA = build_schema(*LOADED_PURCHASE_SCHEMA, load_date=DATE)
CSV_LINE_SCHEMA = build_schema(
    line_id=LONG, file_name=STRING, line_no=INT, raw_text=STRING
)
CSV_RECORD_SCHEMA = build_schema(
    record_id=LONG, file_name=STRING, record_no=INT, raw_text=STRING
)

REVIEW_SCHEMA = build_schema(cid=STRING, review_str=STRING)
CLEAN_REVIEW_SCHEMA = build_schema(
    cid=STRING, positive_review=BOOLEAN, insert_date=STRING
)
REVIEW_MESSAGE_SCHEMA = build_schema(
    review_id=LONG,
    customer_id=LONG,
    review_str=STRING,
    posted_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
LABELLED_REVIEW_SCHEMA = build_schema(
    sample_id=LONG, review_str=STRING, is_positive=BOOLEAN, is_holdout=BOOLEAN
)
STOP_WORD_SCHEMA = build_schema(word=STRING)
TERM_WEIGHT_SCHEMA = build_schema(term=STRING, weight=DecimalType(6, 3))

METRICS_SCHEMA = build_schema(
    customer_id=LONG, amount_spent=MONEY, num_positive_reviews=LONG, num_reviews=LONG
)
