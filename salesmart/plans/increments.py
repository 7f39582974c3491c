"""Changes to a stored warehouse that leave the rest of it as it is: a further batch, corrected prices, withdrawn files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import round_cents
from salesmart.operators.dimensions import new_members
from salesmart.operators.ordering import number_records
from salesmart.operators.validate import accepted_reps, accepted_txns, rep_rejects, txn_rejects, typed_rep_records, typed_txn_records
from salesmart.plans import warehouse as wh
from salesmart.plans.jobs import PARTITIONED, WAREHOUSE_TABLES
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.store import TableStore, new_run_id
from salesmart.sources.xml_files import route_kind

MOST_NAMED_FILES = 1000


def _not_in(records: DataFrame, *stored: DataFrame) -> DataFrame:
    """Records whose file and ordinal none of the stored tables holds.

    A batch is usually a few files.  Their names then reach the stored tables'
    scans, which skip everything that other files brought.
    """
    names = [r["file_name"] for r in records.select("file_name").distinct().limit(MOST_NAMED_FILES + 1).collect()]
    for table in stored:
        keys = table.select("file_name", "ordinal")
        known = keys.where(F.col("file_name").isin(names)) if len(names) <= MOST_NAMED_FILES else keys
        records = records.join(known, ["file_name", "ordinal"], "left_anti")
    return records


def append_batch(txn_raw: DataFrame, rep_raw: DataFrame, store: TableStore) -> DataFrame:
    """Add the new records of a batch to the stored sales, products, customers, reps and rejects; return all sales.

    The stored ``staging`` and ``rejects`` tables say which records were loaded
    before, by file and ordinal.  Those are passed over, so a batch may be repeated or
    overlap an earlier one.  Only new rows are written.  Sale ids go on from the highest one of their
    year, product and customer ids from the highest of all.  A rep, product or
    customer that is already stored stays as it is.  A record of a stored rep adds
    nothing if it says the same, and is rejected as a duplicate if not.
    """
    ensure_checkpoint_dir(store.spark)
    stored = {name: store.read(name) for name in ("staging", "rejects", "sales", "products", "customers", "reps")}
    rejected = lambda kind: stored["rejects"].where(F.col("kind") == kind)
    typed = typed_txn_records(_not_in(txn_raw, stored["staging"], rejected("txn"))).checkpoint()
    accepted = accepted_txns(typed)

    last = stored["sales"].groupBy("year").agg(F.max("sale_id").alias("_last"))
    numbered = number_records(accepted, "_n", group_by="year").join(last, "year", "left")
    sales = numbered.withColumn("sale_id", F.col("_n") + F.coalesce("_last", F.lit(0))).select(*stored["sales"].columns)

    fields = [c for c in stored["reps"].columns if c != "rep_id"]
    known = stored["reps"].select("rep_id", F.struct(*fields).alias("_known"))
    checked = typed_rep_records(_not_in(rep_raw, rejected("rep"))).join(known, "rep_id", "left")
    says = F.struct(*[F.col("commission_value" if c == "commission" else c).alias(c) for c in fields])
    taken = (F.col("reason") == "") & F.col("_known").isNotNull()
    typed_reps = checked.where(~(taken & says.eqNullSafe(F.col("_known")))).withColumn(
        "reason", F.when(taken, "duplicate rID; the stored rep is kept").otherwise(F.col("reason"))
    )
    added = {
        "staging": accepted,
        "sales": sales,
        "products": new_members(stored["products"], accepted, "product_name", "product_id", ["unit_cost", "currency"]),
        "customers": new_members(stored["customers"], accepted, "customer_name", "customer_id", ["country"]),
        "reps": accepted_reps(typed_reps),
        "rejects": txn_rejects(typed).unionByName(rep_rejects(typed_reps)),
    }
    run_id = new_run_id()
    store.begin(run_id, list(added))
    snapshots = [store.stage(name, rows, run_id, PARTITIONED.get(name)) for name, rows in added.items()]
    store.publish(run_id, snapshots, years={name: [] for name in added})
    return store.read("sales")


def corrected_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """``product_name`` and ``new_cost`` of each product whose price in ``prices`` differs from its own.

    Of several prices for one name, that with the lowest ``product_id`` counts.
    """
    listed = prices.where("unit_cost is not null").groupBy("product_name").agg(
        F.min_by("unit_cost", F.struct("product_id", "unit_cost")).alias("new_cost")
    )
    return products.join(listed, "product_name").where("new_cost <> unit_cost").select("product_name", "product_id", "new_cost")


def reprice_facts(prices: DataFrame, store: TableStore) -> DataFrame:
    """Restate the stored facts as if corrected prices had always held, and return the sales facts concerned.

    The store holds ``staging``, ``products``, ``reps`` and both fact tables.
    Products take their corrected prices, and only years with a sale of such a
    product are rewritten.  Fact ids and units stay.  Running it again with the
    same prices finds nothing to correct.
    """
    ensure_checkpoint_dir(store.spark)
    products, staging = store.read("products"), store.read("staging")
    sales_facts, reps_facts = store.read("sales_facts"), store.read("reps_facts")
    corrected = corrected_prices(products, prices).checkpoint()
    repriced = sales_facts.join(corrected, "product_id", "left").withColumn(
        "new_amount", round_cents(F.col("total_units") * F.col("new_cost"))
    )
    changes = repriced.where("new_cost is not null").select(
        "date_id", "product_name", "country", "total_units", F.col("total_amount").alias("old_amount"), "new_amount", "year"
    )
    years = sorted(r["year"] for r in changes.select("year").distinct().collect())
    if not years:
        return changes
    touched = F.col("year").isin(years)
    new_products = products.join(corrected.select("product_id", "new_cost"), "product_id", "left").withColumn(
        "unit_cost", F.coalesce("new_cost", "unit_cost")
    )
    new_sales_facts = repriced.where(touched).withColumn("total_amount", F.coalesce("new_amount", "total_amount"))
    ids = reps_facts.where(touched).select("rep_id", "date_id", "fact_id")
    new_reps_facts = wh.reps_fact_rows(staging.where(touched), new_products, store.read("reps")).join(ids, ["rep_id", "date_id"])

    run_id = new_run_id()
    store.begin(run_id, ["products", "sales_facts", "reps_facts"])
    snapshots = [
        store.stage("products", new_products.select(*products.columns), run_id),
        store.stage("sales_facts", new_sales_facts.select(*sales_facts.columns), run_id, "year"),
        store.stage("reps_facts", new_reps_facts.select(*reps_facts.columns), run_id, "year"),
    ]
    store.publish(run_id, snapshots, years={"sales_facts": years, "reps_facts": years})
    return changes


def _still_named(members: DataFrame, records: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Members that a record without ``_gone`` still names.

    Where the member's earliest record is gone, ``attrs`` come from the earliest
    that is left.  Members that no record ever named stay.
    """
    order = F.struct(*wh.ARRIVAL)
    left = F.when(F.col("_gone").isNull(), order)
    firsts = records.groupBy(key).agg(
        F.min(order).alias("_was"), F.min(left).alias("_is"), F.min_by(F.struct(*attrs), left).alias("_now")
    )
    restated = {c: F.when(F.col("_is") != F.col("_was"), F.col(f"_now.{c}")).otherwise(F.col(c)).alias(c) for c in attrs}
    named = members.join(firsts, key, "left").where("_was is null or _is is not null")
    return named.select(*[restated.get(c, F.col(c)) for c in members.columns])


def _without(sales: DataFrame, records: DataFrame) -> DataFrame:
    """Sales without those of the given records, which lie in the same years.

    Sales do not say which record they came from.  Of several that agree in all but their
    id, as many go as there are such records, the highest ids first.
    """
    fields = [c for c in sales.columns if c != "sale_id"]
    counts = records.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    latest_first = Window.partitionBy(*fields).orderBy(F.desc("sale_id"))
    ranked = sales.withColumn("_rank", F.row_number().over(latest_first)).join(counts, fields, "left")
    return ranked.where("_n is null or _rank > _n").select(*sales.columns)


def withdraw_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Take transaction files, listed by ``file_name``, back out of a stored warehouse, and return its sales facts.

    Their records leave every table, and the tables then say what a load without
    these files would have said, while all that remains keeps its ids.  Only
    years with a withdrawn record, or with a product whose first price was
    withdrawn, are rewritten.  Unknown files, or files already withdrawn, change nothing.  A
    withdrawn file may be delivered again with ``append_batch``.
    """
    ensure_checkpoint_dir(store.spark)
    old = {name: store.read(name) for name in WAREHOUSE_TABLES}
    listed = files.select("file_name").distinct().withColumn("_gone", F.lit(True)).checkpoint()
    # A list of file names is small beside their records, which need not move to meet it.
    records = old["staging"].join(F.broadcast(listed), "file_name", "left")
    gone, kept = records.where("_gone"), records.where("_gone is null").drop("_gone")
    of_txns = (F.col("kind") == "txn") | (
        (F.col("kind") == "file") & (route_kind(F.element_at(F.split("file_name", "/"), -1)) == "txns")
    )
    rejects = old["rejects"].join(listed, "file_name", "left").withColumn("_gone", F.col("_gone").isNotNull() & of_txns)
    years = sorted(r["year"] for r in gone.select("year").distinct().collect())
    if not years and rejects.where("_gone").isEmpty():
        return old["sales_facts"]
    new = {"rejects": rejects.where("not _gone")}
    rewritten, snapshots = {}, []
    run_id = new_run_id()
    store.begin(run_id, WAREHOUSE_TABLES)
    if years:
        # Read back from its files, the product table has a known size, so that small ones are broadcast to the records.
        restated = _still_named(old["products"], records, "product_name", ["unit_cost", "currency"])
        snapshots.append(store.stage("products", restated, run_id))
        products = store.spark.read.schema(restated.schema).parquet(snapshots[0].path)
        before = old["products"].select("product_id", F.col("unit_cost").alias("_cost"))
        repriced = products.join(before, "product_id").where("unit_cost <> _cost")
        priced_anew = kept.join(repriced, "product_name", "left_semi").select("year").distinct().collect()
        fact_years = sorted({*years, *(r["year"] for r in priced_anew)})
        in_years, in_fact_years = F.col("year").isin(years), F.col("year").isin(fact_years)
        sold = kept.where(in_fact_years)

        def with_ids(facts: DataFrame, name: str, id_col: str, key: list[str]) -> DataFrame:
            return facts.join(old[name].where(in_fact_years).select(id_col, *key), key, "left")

        new |= {
            "customers": _still_named(old["customers"], records, "customer_name", ["country"]),
            "time_dim": wh.build_time_dim(kept),
            "product_dim": wh.build_product_dim(products),
            "country_dim": wh.build_country_dim(kept),
            "staging": kept.where(in_years),
            "sales": _without(old["sales"].where(in_years), gone),
            "sales_facts": with_ids(
                wh.sales_fact_rows(sold, products), "sales_facts", "sale_fact_id", ["date_id", "product_id", "country"]
            ),
            "reps_facts": with_ids(wh.reps_fact_rows(sold, products, old["reps"]), "reps_facts", "fact_id", ["rep_id", "date_id"]),
        }
        rewritten = {"staging": years, "sales": years, "sales_facts": fact_years, "reps_facts": fact_years}
    snapshots += [store.stage(name, rows.select(*old[name].columns), run_id, PARTITIONED.get(name)) for name, rows in new.items()]
    store.publish(run_id, snapshots, years=rewritten)
    return store.read("sales_facts")
