"""Typing and validation of shredded records into accepted rows and rejects with a reason.

Validation is one projection: every rule is a column expression, the reason is
the list of failing rules, and a record is accepted when the list is empty.
Nothing leaves the executors and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    clean_text,
    first_text,
    non_empty,
    parse_commission,
    parse_digits,
    parse_month_name_date,
    parse_qty,
    parse_unit_cost,
    parse_us_date,
    strip_first_r,
)

RECORD_KEY = ["file_name", "ordinal"]

ACCEPTED_TXN_COLUMNS = [
    "file_name",
    "ordinal",
    "loaded_at",
    "txn_id",
    "rep_id",
    "customer_name",
    "country",
    "product_name",
    "unit_cost",
    "currency",
    "qty",
    "sale_date",
    "year",
]

ACCEPTED_TXN_SCHEMA = (
    "file_name string, ordinal bigint, loaded_at timestamp, txn_id bigint, rep_id bigint, "
    "customer_name string, country string, product_name string, unit_cost decimal(18,6), "
    "currency string, qty int, sale_date date, year int"
)

REJECT_SCHEMA = "file_name string, ordinal bigint, kind string, reason string"

REP_COLUMNS = [
    "rep_id",
    "surname",
    "first_name",
    "phone",
    "hire_date",
    "commission",
    "territory",
    "certified",
]

REP_SCHEMA = (
    "rep_id bigint, surname string, first_name string, phone string, hire_date date, "
    "commission double, territory string, certified boolean"
)


def _reason(*checks: tuple[Column, str]) -> Column:
    """Semicolon-separated names of failed rules; empty when all pass."""
    return F.concat_ws("; ", *[F.when(failed, F.lit(text)) for failed, text in checks])


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (file_name, ordinal).

    Rows sharing (file_name, ordinal) are whole copies, so dropping exact
    repeats keeps one row per record.  ``distinct`` is a hash aggregate with
    map-side combining; ``dropDuplicates`` on a key subset would need a
    ``first`` over nested columns, which falls back to a sort aggregate.
    """
    return raw.distinct()


# Validation rules in a fixed order: bit i of the rule mask is set when rule i fails.
TXN_RULES = [
    "txn_id is not a digit string",
    "rep_id is not a digit string",
    "customer is missing",
    "country is missing",
    "sale.product is missing",
    "sale.date is not a real M/d/yyyy date",
    "sale.unitcost is not a decimal number",
    "sale.qty is not a number",
]

TYPED_KEY = [
    "file_name",
    "ordinal",
    "loaded_at",
    "txn_id",
    "rep_id",
    "customer_name",
    "country",
    "product_name",
    "unit_cost",
    "currency",
    "qty",
    "sale_date",
]


def _typed_fields() -> list[Column]:
    return [
        F.col("file_name"),
        F.col("ordinal"),
        F.col("loaded_at"),
        parse_digits(clean_text(F.col("txn_id"))).alias("txn_id"),
        parse_digits(clean_text(F.col("rep_id"))).alias("rep_id"),
        first_text("customer").alias("customer_name"),
        first_text("country").alias("country"),
        clean_text(F.col("sale.product")).alias("product_name"),
        parse_unit_cost(clean_text(F.col("sale.unitcost"))).alias("unit_cost"),
        clean_text(F.col("sale.currency")).alias("currency"),
        parse_qty(clean_text(F.col("sale.qty"))).alias("qty"),
        _sale_date().alias("sale_date"),
    ]


def _sale_date() -> Column:
    return parse_us_date(clean_text(F.col("sale.date")))


def _with_mask(typed: DataFrame) -> DataFrame:
    """Add an int mask of the rules that typed columns fail."""
    failed = [
        F.col("txn_id").isNull(),
        F.col("rep_id").isNull(),
        ~non_empty(F.col("customer_name")),
        ~non_empty(F.col("country")),
        ~non_empty(F.col("product_name")),
        F.col("sale_date").isNull(),
        F.col("unit_cost").isNull(),
        F.col("qty").isNull(),
    ]
    mask = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(failed)), F.lit(0))
    return typed.withColumn("_mask", mask.cast("int"))


def _finish(typed: DataFrame) -> DataFrame:
    reason = F.concat_ws(
        "; ", *[F.when(F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0, F.lit(t)) for i, t in enumerate(TXN_RULES)]
    )
    return typed.withColumn("reason", reason).withColumn("year", F.year("sale_date")).drop("_mask")


def typed_txn_records(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``reason`` (empty when accepted) for each distinct transaction record.

    Parsing runs once per raw row; copies of a record parse to equal rows and
    are merged by a hash aggregate on the typed columns.  Because the rule
    mask is an aggregate output, the accept/reject filters above it cannot be
    pushed down and re-evaluate the parsing.

    Raw rows are hash-partitioned on the record key before parsing.  The merge
    groups on a superset of that key, so this exchange takes the place of the
    aggregate's own shuffle rather than adding one, and parsing runs in every
    shuffle partition however few files or row groups the input arrives in.
    The key is unique per record (copies are few), so no partition runs hot.
    """
    spread = raw.repartition(*[F.col(c) for c in RECORD_KEY])
    merged = _with_mask(spread.select(*_typed_fields())).groupBy(*TYPED_KEY).agg(F.max("_mask").alias("_mask"))
    return _finish(merged)


def typed_txns_by_year(raw: DataFrame) -> DataFrame:
    """The rows of ``typed_txn_records``, in order of year, file name and ordinal over all partitions.

    The exchange that brings copies together also puts the records in order, so
    numbering them (``number_in_place``) and storing them by year moves none again.
    Raw rows are ranged by the year of their sale and only then parsed.
    """
    order = ["_year", *RECORD_KEY]
    spread = raw.withColumn("_year", F.year(_sale_date())).repartitionByRange(*order)
    typed = _with_mask(spread.select("_year", *_typed_fields()))
    merged = typed.groupBy("_year", *TYPED_KEY).agg(F.max("_mask").alias("_mask"))
    return _finish(merged.sortWithinPartitions(*order)).drop("_year")


def _typed_row_by_row(records: DataFrame) -> DataFrame:
    """Typed columns and rule mask of each record.

    The fields go through a one-element array, which filters on them do not pass.
    Otherwise each mention of a column in a filter would parse its text again.
    """
    return _with_mask(records.select(F.inline(F.array(F.struct(*_typed_fields())))))


def typed_txn_columns(records: DataFrame) -> DataFrame:
    """Typed columns plus ``reason`` for records already unique per (file_name, ordinal); row-wise, so it streams."""
    return _finish(_typed_row_by_row(records))


def accepted_txn_columns(records: DataFrame) -> DataFrame:
    """The accepted among records already unique per (file_name, ordinal), with the staging columns; row-wise, so it streams.

    A filter on ``reason`` would check every rule again for each of its parts.
    """
    typed = _typed_row_by_row(records).where("_mask = 0")
    return typed.withColumn("year", F.year("sale_date")).select(*ACCEPTED_TXN_COLUMNS)


def accepted_txns(typed: DataFrame) -> DataFrame:
    """Accepted records with the staging columns."""
    return typed.where(F.col("reason") == "").select(*ACCEPTED_TXN_COLUMNS)


def txn_rejects(typed: DataFrame) -> DataFrame:
    """Rejected records as rejects rows of kind ``txn``."""
    return typed.where(F.col("reason") != "").select(
        "file_name", "ordinal", F.lit("txn").alias("kind"), "reason"
    )


def validate_txns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transaction records into (accepted, rejects)."""
    typed = typed_txn_records(raw)
    return accepted_txns(typed), txn_rejects(typed)


def typed_rep_records(raw: DataFrame) -> DataFrame:
    """Typed rep columns plus ``reason``: bad id, missing field or a later duplicate of a rep id."""
    return first_rep_wins(rep_field_checks(raw.distinct()))


def rep_field_checks(records: DataFrame) -> DataFrame:
    """Typed rep columns plus ``reason`` from the record's own fields; row-wise, so it streams."""
    cleaned = records.select(
        "file_name",
        "ordinal",
        *[
            clean_text(F.col(c)).alias(c)
            for c in ["rid", "surname", "first_name", "phone", "hiredate", "commission", "territory", "certified"]
        ],
    )
    typed = cleaned.select(
        "file_name",
        "ordinal",
        parse_digits(strip_first_r(F.col("rid"))).alias("rep_id"),
        "surname",
        "first_name",
        "phone",
        "hiredate",
        "commission",
        "territory",
        parse_month_name_date(F.col("hiredate")).alias("hire_date"),
        parse_commission(F.col("commission")).alias("commission_value"),
        F.col("certified").isNotNull().alias("certified"),
    )
    field_reason = _reason(
        (F.col("rep_id").isNull(), "rID is not r followed by digits"),
        *[(F.col(c).isNull(), f"{c} is missing") for c in ["surname", "first_name", "phone", "hiredate", "commission", "territory"]],
    )
    return typed.withColumn("reason", field_reason)


def first_rep_wins(typed: DataFrame) -> DataFrame:
    """Reject, as duplicates, valid records of a rep id that an earlier valid record already holds."""
    firsts = (
        typed.where(F.col("reason") == "")
        .groupBy("rep_id")
        .agg(F.min(F.struct("file_name", "ordinal")).alias("_first"))
    )
    flagged = typed.join(firsts, "rep_id", "left").withColumn(
        "reason",
        F.when(
            (F.col("reason") == "")
            & ((F.col("_first.file_name") != F.col("file_name")) | (F.col("_first.ordinal") != F.col("ordinal"))),
            F.lit("duplicate rID; an earlier record is kept"),
        ).otherwise(F.col("reason")),
    )
    return flagged.drop("_first")


def accepted_reps(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason") == "").select(
        "rep_id",
        "surname",
        "first_name",
        "phone",
        "hire_date",
        F.col("commission_value").alias("commission"),
        "territory",
        "certified",
    )


def rep_rejects(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason") != "").select(
        "file_name", "ordinal", F.lit("rep").alias("kind"), "reason"
    )


def validate_reps(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rep records into (typed reps keyed by rep_id, rejects)."""
    typed = typed_rep_records(raw)
    return accepted_reps(typed), rep_rejects(typed)
