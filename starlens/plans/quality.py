"""Data-quality audits of the star tables.

Each audit reports findings as rows and never stops a run. Counting is done with single-pass
aggregates per table (``count_if`` over all keys at once), and duplicate detection groups on
narrow columns or row hashes rather than shuffling whole wide rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.money import money_units, to_double, units_to_money
from starlens.operators.lookup import bounded_broadcast
from starlens.sources.schemas import DECLARED_KEYS, DIMENSION_KEYS, FACT_FOREIGN_KEYS, SALE_ID
from starlens.sources.tables import StarTables
from starlens.storage import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position (from 1), stored name and type name.

    Only schemas are read; no data rows are scanned.
    """
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    schema = "table_name string, ordinal int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def source_key_audit(spark: SparkSession, star: StarTables) -> DataFrame:
    """Presence, type, type agreement and NULL count of every declared join key.

    Types agree when every table holding a column of that name (and ``order_date_key`` with
    ``date_key``) gives it the same type. NULLs are counted with one aggregate per table.
    """
    tables = star.by_name()
    types: dict[tuple[str, str], str | None] = {}
    for table, keys in DECLARED_KEYS.items():
        fields = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        for key in keys:
            types[(table, key)] = fields.get(key)

    def family(column: str) -> str:
        return "order_date_key" if column in ("order_date_key", "date_key") else column

    seen: dict[str, set[str]] = {}
    for (table, key), kind in types.items():
        if kind is not None:
            seen.setdefault(family(key), set()).add(kind)

    meta = [
        (table, key, kind is not None, kind, None if kind is None else len(seen[family(key)]) == 1)
        for (table, key), kind in types.items()
    ]
    meta_df = spark.createDataFrame(
        meta,
        "table_name string, column_name string, present boolean, data_type string, types_match boolean",
    )

    counts = []
    for table, keys in DECLARED_KEYS.items():
        present = [k for k in keys if types[(table, k)] is not None]
        if not present:
            continue
        agg = tables[table].agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in present])
        counts.append(
            agg.unpivot([], present, "column_name", "null_count").select(
                F.lit(table).alias("table_name"), "column_name", "null_count"
            )
        )
    nulls = _union(counts)
    order = {pair: i for i, pair in enumerate(types)}
    ordinal = F.create_map(
        *[x for (t, k), i in order.items() for x in (F.lit(f"{t}.{k}"), F.lit(i))]
    )
    return (
        meta_df.join(nulls, ["table_name", "column_name"], "left")
        .orderBy(ordinal[F.concat_ws(".", "table_name", "column_name")])
        .select("table_name", "column_name", "present", "data_type", "types_match", "null_count")
    )


def repeated_row_groups(star: StarTables) -> DataFrame:
    """Order lines stored more than once as identical rows, with how often.

    Rows equal in order number, line and revision are identical in every column, so only
    those three narrow columns are shuffled; copies are combined map-side first.
    """
    return (
        star.sales.groupBy(*SALE_ID)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _content(columns: list[str]) -> list[Column]:
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return parts


def row_fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a row's content in which NULLs and positions are distinguished."""
    return F.xxhash64(*_content(columns))


def row_fingerprint_32(columns: list[str]) -> Column:
    """A second, independent 32-bit content hash (Murmur3) to pair with ``row_fingerprint``."""
    return F.hash(*_content(columns))


def dimension_key_duplicates(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """For each dimension: rows, distinct and NULL keys, repeated keys, conflicting keys.

    A key is repeated when more than one row holds it and conflicting when those rows differ
    in some column (NULLs equal). Rows are compared through two independent 64-bit content
    hashes, so only (key, hash, hash) triples are shuffled instead of whole rows.
    """
    parts = []
    for table, key in DIMENSION_KEYS.items():
        df = tables[table]
        cols = df.columns
        variants = (
            df.select(
                F.col(key).alias("_key"),
                row_fingerprint(cols).alias("_h1"),
                row_fingerprint_32(cols).alias("_h2"),
            )
            .groupBy("_key", "_h1", "_h2")
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        per_key = variants.groupBy("_key").agg(
            F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_variants")
        )
        parts.append(
            per_key.agg(
                F.sum("_rows").alias("row_count"),
                F.count_if(F.col("_key").isNotNull()).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
                F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
                F.count_if(F.col("_key").isNotNull() & (F.col("_variants") > 1)).alias("conflicting_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                F.col("null_keys").cast("bigint").alias("null_keys"),
                F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
                F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
            )
        )
    return _union(parts)


def fact_orphan_keys(star: StarTables) -> DataFrame:
    """NULL and unmatched foreign keys of the sales fact, with the sales they carry.

    The four keys are unpivoted from one scan of the fact into (column, value) pairs and
    totalled per pair (hot keys collapse map-side); only the per-value totals are then
    anti-matched against the dimension keys.
    """
    fact = star.sales.select(
        money_units("sales_amount").alias("_sales"),
        *[F.col(c).cast("bigint").alias(c) for c in FACT_FOREIGN_KEYS],
    )
    pairs = fact.unpivot(["_sales"], list(FACT_FOREIGN_KEYS), "column_name", "_value")
    per_value = pairs.groupBy("column_name", "_value").agg(
        F.count(F.lit(1)).alias("_rows"), units_to_money(F.sum("_sales")).alias("_sales")
    )
    tables = star.by_name()
    known = _union(
        [
            tables[dim]
            .select(F.lit(fk).alias("column_name"), F.col(dim_col).cast("bigint").alias("_value"))
            .where(F.col("_value").isNotNull())
            .distinct()
            for fk, (dim, dim_col) in FACT_FOREIGN_KEYS.items()
        ]
    ).withColumn("_known", F.lit(True))
    marked = per_value.join(known, ["column_name", "_value"], "left")
    orphan = F.col("_value").isNotNull() & F.col("_known").isNull()
    out = marked.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
        to_double(F.coalesce(F.sum(F.when(orphan, F.col("_sales"))), F.lit(0))).alias("orphan_sales"),
    )
    names = list(FACT_FOREIGN_KEYS)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("column_name"))
    return out.orderBy(order)


def _multiplicities(dim: DataFrame, key: str, alias: str) -> DataFrame:
    """Identical-row groups of keys held by more than one row: (key, group size)."""
    groups = dim.where(F.col(key).isNotNull()).groupBy(
        F.col(key).alias(alias), row_fingerprint(dim.columns).alias("_h")
    ).agg(F.count(F.lit(1)).alias(f"{alias}_n"))
    crowded = groups.groupBy(alias).agg(F.sum(f"{alias}_n").alias("_total")).where(F.col("_total") > 1)
    # Computed once: the size check and the audit's join then read the stored result.
    found = materialize(groups.join(crowded.select(alias), alias).select(alias, f"{alias}_n"))
    return bounded_broadcast(found)


def post_join_audit(star: StarTables) -> DataFrame:
    """Row growth, duplicate rows and key NULLs of sales joined to four raw dimensions.

    The joined table (left joins to product, customer, date and territory on raw rows, so a
    key held by k rows yields k rows) is never materialised. A sale joins one row per matching
    dimension row; only keys held by several rows change anything, and those are few, so the
    fact is grouped by content once and combined with the multiplicity of each such key:
    a group of c identical sales meeting dimension groups of sizes s1..s4 yields one distinct
    joined row occurring c * s1 * s2 * s3 * s4 times.
    """
    fact_keys = list(FACT_FOREIGN_KEYS)
    groups = star.sales.groupBy(*SALE_ID, *fact_keys, F.col("sales_amount").isNull().alias("_no_amount")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    tables = star.by_name()
    occ = F.col("_c")
    joined = groups
    for fk, (dim, dim_col) in FACT_FOREIGN_KEYS.items():
        alias = f"_{fk}_m"
        mult = _multiplicities(tables[dim], dim_col, alias)
        joined = joined.join(mult, joined[fk] == mult[alias], "left").drop(alias)
        occ = occ * F.coalesce(F.col(f"{alias}_n"), F.lit(1))
    joined = joined.withColumn("_occ", occ)
    null_cols = [*fact_keys, "sales_amount"]

    def is_null(c: str) -> Column:
        return F.col("_no_amount") if c == "sales_amount" else F.col(c).isNull()

    totals = joined.agg(
        F.sum("_c").alias("rows_before"),
        F.sum("_occ").alias("rows_after"),
        F.count_if(F.col("_occ") > 1).alias("duplicate_groups"),
        F.sum(F.col("_occ") - 1).alias("surplus_rows"),
        *[F.coalesce(F.sum(F.when(is_null(c), F.col("_occ"))), F.lit(0)).alias(f"null_{c}") for c in null_cols],
    )
    rows = [
        ("rows_before", None, "rows_before"),
        ("rows_after", None, "rows_after"),
        ("row_delta", None, None),
        ("duplicate_groups", None, "duplicate_groups"),
        ("surplus_rows", None, "surplus_rows"),
        *[("null_count", c, f"null_{c}") for c in null_cols],
    ]
    entries = []
    for check, column, source in rows:
        value = F.col("rows_after") - F.col("rows_before") if source is None else F.col(source)
        entries.append(
            F.struct(
                F.lit(check).alias("check"),
                F.lit(column).cast("string").alias("column_name"),
                F.coalesce(value, F.lit(0)).cast("bigint").alias("value"),
            )
        )
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def measure_summary(star: StarTables) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of five sale measures.

    One scan, one global aggregate. The sums of values and of squares are exact decimals, so
    mean and deviation come out bit-for-bit the same however the rows are partitioned:
    mean = S1 / n and stddev = sqrt((S2 - S1 * S1 / n) / (n - 1)), evaluated in doubles.
    """
    measures = ["order_quantity", "unit_price", "sales_amount", "tax_amt", "freight"]
    aggs = []
    for m in measures:
        exact = F.col(m).cast("decimal(18,0)") if m == "order_quantity" else F.col(m).cast("decimal(18,4)")
        aggs += [
            F.count(m).alias(f"{m}__n"),
            to_double(F.sum(exact)).alias(f"{m}__s1"),
            to_double(F.sum(exact * exact)).alias(f"{m}__s2"),
            F.min(m).cast("double").alias(f"{m}__min"),
            F.max(m).cast("double").alias(f"{m}__max"),
        ]
    agg = star.sales.agg(*aggs)
    entries = []
    for m in measures:
        n = F.col(f"{m}__n").cast("double")
        s1, s2 = F.col(f"{m}__s1"), F.col(f"{m}__s2")
        variance = (s2 - s1 * s1 / n) / (n - F.lit(1.0))
        stddev = F.when(F.col(f"{m}__n") >= 2, F.sqrt(F.greatest(variance, F.lit(0.0))))
        entries.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__n").cast("bigint").alias("non_null_count"),
                F.try_divide(s1, n).alias("mean"),
                stddev.alias("stddev"),
                F.col(f"{m}__min").alias("min"),
                F.col(f"{m}__max").alias("max"),
            )
        )
    return agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*")

