"""Schemas for applications, accounts, enquiries, scores and the raw file tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

APPLICATIONS_SCHEMA = (
    StructType()
    .add("uid", StringType())
    .add("name_contract_type", StringType())
    .add("target", IntegerType())
)

ACCOUNTS_SCHEMA = (
    StructType()
    .add("uid", StringType())
    .add("credit_type", StringType())
    .add("loan_amount", DoubleType())
    .add("amount_overdue", DoubleType())
    .add("open_date", StringType())
    .add("closed_date", StringType())
    .add("payment_hist_string", StringType())
)

ENQUIRIES_SCHEMA = (
    StructType()
    .add("uid", StringType())
    .add("enquiry_type", StringType())
    .add("enquiry_amt", DoubleType())
    .add("enquiry_date", StringType())
)

FILES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("batch_id", LongType())
    .add("data_set", StringType())
    .add("received_at", TimestampNTZType())
    .add("body", StringType())
)

SCORES_SCHEMA = (
    StructType()
    .add("uid", StringType())
    .add("name_contract_type", StringType())
    .add("probability_0", DoubleType())
    .add("probability_1", DoubleType())
)

TABLE_SCHEMAS = {
    "flags": APPLICATIONS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "enquiries": ENQUIRIES_SCHEMA,
    "flag_files": FILES_SCHEMA,
    "account_files": FILES_SCHEMA,
    "enquiry_files": FILES_SCHEMA,
}

APPLICATION_COLUMNS = tuple(APPLICATIONS_SCHEMA.names)
ACCOUNT_COLUMNS = tuple(ACCOUNTS_SCHEMA.names)
ENQUIRY_COLUMNS = tuple(ENQUIRIES_SCHEMA.names)
SCORE_COLUMNS = tuple(SCORES_SCHEMA.names)

# Composite key that identifies an application when its label is unknown.
APPLICATION_KEY = ("uid", "name_contract_type")
