"""Shared DuckDB SQL fragments used by the reference queries."""

WHITESPACE = r"[ \t\n\x0B\f\r]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def parse_month_first_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"
    return f"""
        CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '/0000')
             THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END"""


def total(amount: str = "quantity * unit_price") -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(20, 4)"


def spending_bin_sql(amount: str) -> str:
    lower_bound = f"({amount} - {amount} % 10000)::BIGINT"
    return f"""
        CASE WHEN {amount} < 10000 THEN '0-9999'
             WHEN {amount} < 90000 THEN {lower_bound} || '-' || ({lower_bound} + 9999)
             ELSE '90000+' END"""


TOKENS = r"regexp_extract_all(lower(coalesce(review_str, '')), '[^ \t\n\x0B\f\r]+')"
IS_POSITIVE = f"list_contains({TOKENS}, 'good')"
INVOICE_DATE = parse_month_first_timestamp_sql(trim_sql("invoice_date_str"))

REVIEWS = f"""(
    SELECT {parse_integer_sql(trim_sql("cid"))} AS customer_id, {IS_POSITIVE} AS positive FROM movie_review
)"""

REVIEW_FEED = f"(SELECT DISTINCT *, {IS_POSITIVE} AS positive FROM review_feed)"

# By definition, the metrics aggregate over the many-to-many join of purchase lines and reviews.
PAIR_METRICS = """
    sum(quantity * unit_price)::DECIMAL(20, 4) AS amount_spent,
    count(*) FILTER (positive) AS num_positive_reviews,
    count(*) AS num_reviews"""

METRICS = f"""(
    SELECT customer_id, {PAIR_METRICS}
    FROM user_purchase JOIN {REVIEWS} USING (customer_id)
    GROUP BY customer_id
)"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

# Parse each CSV line into a list of field values; the list is null if the quoting is malformed.
CSV_FIELDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(raw_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(raw_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
    ) END AS f
    FROM purchase_csv_lines
)"""

VALIDATED_LINES = rf"""(
    SELECT line_id, file_name, line_no,
           f[1] AS invoice_number, f[2] AS stock_code, f[3] AS detail,
           {parse_integer_sql("trim(f[4], ' ')", "INTEGER")} AS quantity,
           f[5] AS invoice_date_str,
           CASE WHEN regexp_full_match(f[6], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(f[6] AS DECIMAL(8, 3)) END AS unit_price,
           {parse_integer_sql("trim(f[7], ' ')")} AS customer_id,
           f[8] AS country,
           CASE WHEN len(f) IS DISTINCT FROM 8 THEN 'malformed'
                WHEN length(f[1]) > 10 THEN 'invoice_number'
                WHEN length(f[2]) > 20 THEN 'stock_code'
                WHEN length(f[3]) > 1000 THEN 'detail'
                WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
                WHEN length(f[5]) > 30 THEN 'invoice_date_str'
                WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
                WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
                WHEN length(f[8]) > 20 THEN 'country' END AS reason
    FROM {CSV_FIELDS}
    WHERE line_no <> 1
)"""
