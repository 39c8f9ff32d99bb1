"""Explicit schemas for the inputs and the Bronze, Silver and Gold layers. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
UTC_TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from `base`, with `columns` overriding types or adding fields."""
    field_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate that `df` has every expected column with the right type, and return it. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df


# One raw search API response, as stored in the landing zone.
PAGE_SCHEMA = build_schema(
    run_id=LONG,
    company_name_searched=TEXT,
    page_no=INT,
    fetched_at=UTC_TIMESTAMP,
    http_status=INT,
    body=TEXT,
)

# One entry of a response's results array. Salaries are strings here because the API sends both numbers and strings.
RESULT_ENTRY_SCHEMA = build_schema(
    id=TEXT,
    title=TEXT,
    company=build_schema(display_name=TEXT),
    location=build_schema(display_name=TEXT),
    description=TEXT,
    salary_min=TEXT,
    salary_max=TEXT,
    contract_type=TEXT,
    contract_time=TEXT,
    category=build_schema(label=TEXT),
    created=TEXT,
    redirect_url=TEXT,
)

BRONZE_SCHEMA = build_schema(
    company_name_searched=TEXT,
    job_id=TEXT,
    job_title=TEXT,
    company=TEXT,
    location=TEXT,
    description=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    contract_type=TEXT,
    contract_time=TEXT,
    category=TEXT,
    created=UTC_TIMESTAMP,
    redirect_url=TEXT,
    extracted_at=UTC_TIMESTAMP,
)

# A flattened extract as passed to the loader: in fetch order, with `created` still an unparsed string.
BATCH_SCHEMA = build_schema(BRONZE_SCHEMA, created=TEXT, fetch_seq=LONG)

SILVER_SCHEMA = build_schema(
    BRONZE_SCHEMA,
    title_clean=TEXT,
    company_clean=TEXT,
    city=TEXT,
    year=INT,
    month=INT,
    year_month=TEXT,
    seniority=TEXT,
    is_remote=BOOLEAN,
    capability_domain=TEXT,
)

STORED_SILVER_SCHEMA = build_schema(SILVER_SCHEMA, processed_at=TimestampType())

GOLD_SCHEMA = build_schema(
    company_clean=TEXT,
    capability_domain=TEXT,
    year_month=TEXT,
    job_count=LONG,
    total_tech_jobs=LONG,
    tech_share=DOUBLE,
    capability_rank=INT,
    dominant_capability=BOOLEAN,
    tech_intensity_rank=INT,
)

TRACKED_COMPANIES_SCHEMA = build_schema(company_seq=LONG, company_name=TEXT)

TITLE_LABELS_SCHEMA = build_schema(
    label_id=LONG,
    job_id=TEXT,
    job_title=TEXT,
    capability_label=TEXT,
    seniority_label=TEXT,
    labelled_at=UTC_TIMESTAMP,
)

TITLE_RULES_SCHEMA = build_schema(
    rule_id=LONG, rule_set=TEXT, keyword=TEXT, whole_word=BOOLEAN, label=TEXT
)

SKILL_TERMS_SCHEMA = build_schema(term=TEXT, skill=TEXT)
