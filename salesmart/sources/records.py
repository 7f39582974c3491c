"""Readers for the shredded record tables and earlier dimensions, with declared schemas.

Schemas are declared, never inferred: a scan reads only the columns a plan
uses (Parquet column pruning) and filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_RECORD_SCHEMA = (
    "file_name string, ordinal bigint, loaded_at timestamp, txn_id string, rep_id string, "
    "customer array<string>, country array<string>, "
    "sale struct<date:string, product:string, unitcost:string, currency:string, qty:string>"
)

REP_RECORD_SCHEMA = (
    "file_name string, ordinal bigint, loaded_at timestamp, rid string, surname string, "
    "first_name string, phone string, hiredate string, commission string, territory string, "
    "certified string"
)

PRODUCT_SCHEMA = "product_id bigint, product_name string, unit_cost decimal(18,6), currency string"
CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, country string"

FILE_TABLE_SCHEMA = "path string, size bigint, modified_at timestamp, content string"


def _table(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_txn_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ``<txn>`` element already shredded, every leaf still text."""
    return spark.read.schema(TXN_RECORD_SCHEMA).parquet(_table(source_dir, "txn_records"))


def read_rep_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ``<rep>`` element already shredded, every leaf still text."""
    return spark.read.schema(REP_RECORD_SCHEMA).parquet(_table(source_dir, "rep_records"))


def read_known_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension left by an earlier load."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(_table(source_dir, "known_products"))


def read_known_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension left by an earlier load."""
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(_table(source_dir, "known_customers"))


def read_file_table(spark: SparkSession, source_dir: str, name: str = "xml_files") -> DataFrame:
    """Files of drop folders as a table: path, size, modified_at and whole text content."""
    return spark.read.schema(FILE_TABLE_SCHEMA).parquet(_table(source_dir, name))
