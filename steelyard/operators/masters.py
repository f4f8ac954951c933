"""Master data upkeep: products, patches, deletes, rosters, logins and role rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.schemas import CATALOGUE_SIZES, DEFAULT_SIZE_MM


def default_product(products: DataFrame) -> DataFrame:
    """The product lots and lines default to: the 12 mm bar with the lowest id, else the lowest id.

    A global one-row aggregate; the job fails when there is no product.
    """
    pick = products.agg(F.min_by(F.struct("product_id", "size_mm", "unit"),
                                 F.struct(F.when(F.col("size_mm") == DEFAULT_SIZE_MM, 0).otherwise(1),
                                          F.col("product_id"))).alias("p"))
    checked = F.when(F.col("p").isNull(), F.raise_error(F.lit("bar_products is empty"))).otherwise(F.col("p"))
    return pick.select(checked.alias("p")).select("p.product_id", "p.size_mm", "p.unit")


def resolve_products(products: DataFrame, sizes: DataFrame,
                     allowed: Sequence[int] = CATALOGUE_SIZES) -> DataFrame:
    """Get or create a product per requested bar size; sizes outside the catalogue are rejected.

    ``sizes``: one column ``size_mm`` (repeats allowed).  New products take ids
    after the current highest, in ascending size order; at most one per
    catalogue size, so the numbering window sees at most a handful of rows.
    """
    wanted = sizes.where(F.col("size_mm").isNotNull()).select("size_mm").distinct()
    existing = products.groupBy("size_mm").agg(F.min("product_id").alias("_pid"))
    top = products.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("_top")).withColumn("_k", F.lit(1))
    ok = F.col("size_mm").isin(*allowed)
    rows = wanted.join(existing, "size_mm", "left").withColumn("_k", F.lit(1)).join(top, "_k")
    new = rows.where(ok & F.col("_pid").isNull())
    new = new.withColumn("_pid", F.col("_top") + F.row_number().over(Window.orderBy("size_mm")))
    old = rows.where(~ok | F.col("_pid").isNotNull())
    return (old.select("size_mm", F.when(ok, F.col("_pid")).alias("product_id"), F.lit(False).alias("created"),
                       (~ok).alias("rejected"))
            .unionByName(new.select("size_mm", F.col("_pid").cast("bigint").alias("product_id"),
                                    F.lit(True).alias("created"), F.lit(False).alias("rejected"))))


def backfill_sizes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Missing size labels on lines filled from the line's product; applying it twice changes nothing."""
    uniq = lines.dropDuplicates(["sale_item_id"]).select("sale_item_id", "product_id", "size_mm")
    joined = uniq.join(products.select("product_id", F.col("size_mm").alias("_ps")), "product_id", "left")
    return joined.select("sale_item_id", "product_id",
                         F.coalesce("size_mm", "_ps").alias("size_mm"),
                         (F.col("size_mm").isNull() & F.col("_ps").isNotNull()).alias("filled"))


def insert_missing(target: DataFrame, rows: DataFrame, key: str, order: str) -> DataFrame:
    """Rows whose key is new to ``target``, the first by ``order`` when a key repeats.

    Returns the rows to insert; existing target rows are never touched.
    """
    first = rows.groupBy(key).agg(F.min_by(F.struct(*rows.columns), F.col(order)).alias("_r"))
    return first.join(target.select(key), key, "left_anti").select("_r.*")


def table_counts(tables: Mapping[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Row count of each named table (repeated rows included)."""
    out = None
    for n in names:
        c = tables[n].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


# Which roles may post which kind of request; Admin may post everything.
ROLE_RULES: dict[str, tuple[str, ...]] = {
    "booking": ("Admin", "Warehouse", "Accounts"),
    "sale": ("Admin", "Sales", "Accounts"),
    "dispatch": ("Admin", "Warehouse", "Sales", "Accounts"),
    "payment": ("Admin", "Accounts"),
    "master": ("Admin",),
}


def authorize_requests(spark: SparkSession, requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each (user_id, kind) request flagged allowed by the poster's role (compared exactly).

    The rule table is a fixed handful of rows and is broadcast.
    """
    rules = spark.createDataFrame([(k, r) for k, roles in ROLE_RULES.items() for r in roles],
                                  "kind string, role string").withColumn("_ok", F.lit(True))
    return (requests.join(users.select("user_id", "role"), "user_id", "left")
            .join(F.broadcast(rules), ["kind", "role"], "left")
            .select("user_id", "kind", F.coalesce("_ok", F.lit(False)).alias("allowed")))


def upsert_masters(target: DataFrame, patches: DataFrame, key: str, fields: Sequence[str],
                   allow_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """Insert or patch master rows, changing only supplied fields.

    ``patches``: ``key``, ``set_fields`` (array of the field names supplied)
    and a column per field.  A field named in ``set_fields`` is written, an
    explicit null included; others keep their value.  Of several patches of one
    key, the one with the highest ``seq`` (if there is such a column) wins per field.  An empty patch is
    rejected unless ``allow_empty``.  Returns the new table, with ``changed``
    telling whether any field differs (null compared as a value), and the
    rejected patches.
    """
    empty = F.size(F.coalesce("set_fields", F.array())) == 0
    rejects = patches.where(empty & F.lit(not allow_empty)).select(key, F.lit("empty_patch").alias("reason"))
    good = patches.where(~empty | F.lit(allow_empty))
    order = F.col("seq") if "seq" in patches.columns else F.lit(0)
    # One patch per key: for each field the last one that supplies it, kept in a struct as its value may be null.
    p = good.groupBy(key).agg(*[
        F.max_by(F.struct(f), F.when(F.array_contains(F.coalesce("set_fields", F.array()), f), order)).alias(f"_new_{f}")
        for f in fields])
    merged = target.join(p, key, "full")
    cols = []
    changed = F.lit(False)
    for c in target.columns:
        if c in fields:
            new = F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}").getField(c)).otherwise(F.col(c))
            changed = changed | ~new.eqNullSafe(F.col(c))
            cols.append(new.alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols, changed.alias("changed")), rejects


def delete_masters(target: DataFrame, key: str, requests: DataFrame,
                   references: Sequence[tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """Delete master rows by key unless other rows still refer to them.

    ``references``: (table, column) pairs naming this master's key.  Returns
    the outcome per request (deleted, reason 'referenced' or 'not_found') and
    the remaining table.
    """
    used = None
    for df, col in references:
        ids = df.where(F.col(col).isNotNull()).select(F.col(col).alias(key))
        used = ids if used is None else used.unionByName(ids)
    used = used.distinct().withColumn("_ref", F.lit(True))
    req = requests.select(key).distinct()
    known = target.select(key).distinct().withColumn("_known", F.lit(True))
    out = (req.join(known, key, "left").join(used, key, "left")
           .select(key,
                   (F.col("_known").isNotNull() & F.col("_ref").isNull()).alias("deleted"),
                   F.when(F.col("_known").isNull(), F.lit("not_found"))
                   .when(F.col("_ref").isNotNull(), F.lit("referenced")).alias("reason")))
    gone = out.where("deleted").select(key)
    return out, target.join(gone, key, "left_anti")


def amend_rosters(rosters: DataFrame, add: DataFrame, remove: DataFrame) -> DataFrame:
    """New dealer roster per person: (roster ∪ add) minus remove, distinct and ascending.

    All three inputs are (sales_person_id, dealer_id) rows; the set algebra is
    a union and an anti-join before one sorted collect per person.
    """
    kept = rosters.unionByName(add).distinct().join(remove, ["sales_person_id", "dealer_id"], "left_anti")
    return kept.groupBy("sales_person_id").agg(F.array_sort(F.collect_list("dealer_id")).alias("dealer_ids"))


def reassign_dealers(dealers: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply full-roster requests in ``seq`` order; returns each dealer's final sales_person_id.

    A request (person, list) unassigns the person's dealers missing from the
    list and takes over the listed ones.  Per dealer only two facts matter:
    the last request listing it, and whether its person (or, when never
    listed, the dealer's current person) posted a later request.  Both are
    aggregates, so no request is replayed one by one.  A null list is a no-op.
    """
    req = requests.where(F.col("dealer_ids").isNotNull())
    listed = (req.select("seq", "sales_person_id", F.explode("dealer_ids").alias("dealer_id"))
              .groupBy("dealer_id").agg(F.max_by(F.struct("seq", "sales_person_id"), "seq").alias("_last")))
    last_by_person = req.groupBy("sales_person_id").agg(F.max("seq").alias("_pseq"))
    d = (dealers.select("dealer_id", "sales_person_id").join(listed, "dealer_id", "left")
         .withColumn("_owner", F.coalesce(F.col("_last.sales_person_id"), F.col("sales_person_id")))
         .join(last_by_person.withColumnRenamed("sales_person_id", "_owner"), "_owner", "left"))
    never_listed = F.col("_last").isNull()
    final = (F.when(never_listed & F.col("_pseq").isNotNull(), F.lit(None).cast("bigint"))
             .when(never_listed, F.col("sales_person_id"))
             .when(F.col("_pseq") > F.col("_last.seq"), F.lit(None).cast("bigint"))
             .otherwise(F.col("_last.sales_person_id")))
    return d.select("dealer_id", final.alias("sales_person_id"))
