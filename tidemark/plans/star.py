"""Silver star schema: table registry, dependency-ordered build, key checks, versioned replace."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import Catalog
from ..sources.versions import VersionedTable
from . import market, retail


@dataclass(frozen=True)
class TableSpec:
    name: str
    build: Callable[[SparkSession, DataFrame, dict], DataFrame]
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    depends_on: tuple[str, ...] = field(default_factory=tuple)
    # sort inside each file so row-group min/max statistics let readers skip on these columns
    cluster_by: tuple[str, ...] = ()


SILVER: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("dim_date", lambda spark, raw, deps: retail.dim_date(raw), ("date_sk",)),
    TableSpec("dim_customer_profile", lambda spark, raw, deps: retail.dim_customer_versions(raw),
              ("user_id", "valid_from")),
    TableSpec("dim_product_catalog", lambda spark, raw, deps: retail.dim_product_versions(raw),
              ("product_id", "valid_from")),
    TableSpec("dim_supplier", lambda spark, raw, deps: retail.dim_supplier_versions(raw),
              ("supplier_id", "valid_from")),
    TableSpec("dim_warehouse", lambda spark, raw, deps: retail.dim_warehouse_versions(raw),
              ("warehouse_id", "valid_from")),
    TableSpec("fact_order_service",
              lambda spark, raw, deps: retail.fact_order_service(raw, deps["dim_customer_profile"],
                                                                 deps["dim_product_catalog"]),
              ("order_id",), ("date_sk",), ("dim_customer_profile", "dim_product_catalog", "dim_date")),
    TableSpec("fact_inventory_position",
              lambda spark, raw, deps: retail.fact_inventory_position(raw, deps["dim_warehouse"],
                                                                      deps["dim_product_catalog"]),
              # warehouse_sk names one warehouse version: as a folder partition it would write
              # one directory of tiny files per version, so the rows are clustered on it instead
              ("change_id",), (), ("dim_warehouse", "dim_product_catalog", "dim_date"),
              cluster_by=("warehouse_sk", "change_id")),
    TableSpec("fact_customer_engagement",
              lambda spark, raw, deps: retail.fact_customer_engagement(raw, deps["dim_customer_profile"],
                                                                       deps["dim_product_catalog"]),
              ("user_id", "product_id", "event_date"), ("event_date",),
              ("dim_customer_profile", "dim_product_catalog")),
]}


def resolve(selection: str | Iterable[str] = "all") -> list[str]:
    """Table names for a selection ('all', a comma list or names), unknown names rejected."""
    if isinstance(selection, str):
        names = list(SILVER) if selection.strip() == "all" else [s.strip() for s in selection.split(",") if s.strip()]
    else:
        names = list(selection)
    unknown = sorted(set(names) - set(SILVER))
    if unknown:
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    return names


def build_order(names: Iterable[str]) -> list[str]:
    """Topological order of the chosen tables plus everything they depend on."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str, path: tuple = ()) -> None:
        if n in path:
            raise ValueError(f"dependency cycle at {n}")
        if n in seen:
            return
        for d in SILVER[n].depends_on:
            visit(d, path + (n,))
        seen.add(n)
        order.append(n)

    for n in names:
        visit(n)
    return order


def key_stats(df: DataFrame, name: str, key: Iterable[str]) -> DataFrame:
    """One row: row_count, key values held by more than one row, rows with a null key column."""
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("c"), F.max(any_null).alias("n"))
    out = per_key.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count_if(F.col("c") > 1).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.when(F.col("n"), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"))
    return out.select(F.lit(name).alias("table_name"), "row_count", "duplicate_keys", "null_keys",
                      ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("ok"))


def assert_keys(report: DataFrame) -> None:
    """Fail naming each table whose key is repeated or null."""
    bad = [r.table_name for r in report.filter(~F.col("ok")).select("table_name").collect()]
    if bad:
        raise ValueError("primary key check failed for: " + ", ".join(sorted(bad)))


def build_silver(spark: SparkSession, raw: DataFrame, root: str, selection="all") -> DataFrame:
    """Build the chosen tables in dependency order under ``root``, one versioned table each.

    Each table is computed once: its rows are staged as a new version, the
    key check reads the staged files, and only a table that passes is
    published (a failing one raises and stays invisible to readers).
    Dependants join the stored dimensions instead of recomputing them.
    Returns the key report of the published tables.
    """
    built: dict[str, DataFrame] = {}
    reports = []
    raw = retail.messages(raw)
    for name in build_order(resolve(selection)):
        spec = SILVER[name]
        table = VersionedTable(spark, f"{root}/{name}")
        df = spec.build(spark, raw, built)
        if spec.cluster_by:
            df = df.sortWithinPartitions(*spec.cluster_by)
        version, rows = table.stage(df, partition_by=list(spec.partition_by))
        staged = spark.read.parquet(table.path_of(version))
        report = key_stats(staged, name, spec.key)
        assert_keys(report)
        table.publish(version, rows, "replace")
        built[name] = staged
        reports.append(report)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def key_uniqueness_report(spark: SparkSession, raw: DataFrame, bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Key report over every built table, computed from the builders without writing."""
    raw = retail.messages(raw)
    customers = retail.dim_customer_versions(raw)
    products = retail.dim_product_versions(raw)
    warehouses = retail.dim_warehouse_versions(raw)
    tables = [
        ("dim_customer_profile", customers, ("user_id", "valid_from")),
        ("dim_product_catalog", products, ("product_id", "valid_from")),
        ("dim_supplier", retail.dim_supplier_versions(raw), ("supplier_id", "valid_from")),
        ("dim_warehouse", warehouses, ("warehouse_id", "valid_from")),
        ("dim_date", retail.dim_date(raw), ("date_sk",)),
        ("fact_order_service", retail.fact_order_service(raw, customers, products), ("order_id",)),
        ("fact_inventory_position", retail.fact_inventory_position(raw, warehouses, products), ("change_id",)),
        ("fact_customer_engagement", retail.fact_customer_engagement(raw, customers, products),
         ("user_id", "product_id", "event_date")),
        ("gold_daily_summary", market.gold_daily_summary(bars, securities), ("symbol", "trade_date")),
    ]
    out = None
    for name, df, key in tables:
        r = key_stats(df, name, key)
        out = r if out is None else out.unionByName(r)
    return out


# --------------------------------------------------------------------------- job entry points

def silver_star_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "silver")
    return build_silver(spark, Catalog(spark, base_dir).retail_messages, root)


def key_uniqueness_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return key_uniqueness_report(spark, c.retail_messages, c.bars, c.securities)
