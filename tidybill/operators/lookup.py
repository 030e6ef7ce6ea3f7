"""Dimension-table lookups: product catalog, region aliases, organisation master.

The joins carry no hint: Spark broadcasts a dimension by its measured size, or shuffles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.functions.categories import department_key, normalise_region, project_key
from tidybill.functions.identifiers import normalise_sku
from tidybill.functions import vocab


def sku_catalog_index(catalog: DataFrame) -> DataFrame:
    """Normalised alias -> the matching catalog row with the smallest SKU (binary order)."""
    best = F.min(F.struct(F.col("sku"), F.col("service"), F.col("resource_kind")))
    return (catalog.select(normalise_sku(F.col("sku_alias")).alias("_alias"), "sku", "service", "resource_kind")
            .where(F.col("_alias").isNotNull())
            .groupBy("_alias").agg(best.alias("_best"))
            .select("_alias", F.col("_best.sku").alias("_sku"), F.col("_best.service").alias("service"),
                    F.col("_best.resource_kind").alias("resource_kind")))


def resolve_skus(rows: DataFrame, raw_col: str, catalog: DataFrame) -> DataFrame:
    """Add sku_norm, sku, service, resource_kind and in_catalog from the catalog table."""
    index = sku_catalog_index(catalog)
    with_norm = rows.withColumn("sku_norm", normalise_sku(F.col(raw_col)))
    joined = with_norm.join(index, with_norm["sku_norm"] == index["_alias"], "left")
    return (joined.withColumn("in_catalog", F.col("_alias").isNotNull())
            .withColumn("sku", F.coalesce(F.col("_sku"), F.col("sku_norm")))
            .drop("_alias", "_sku"))


def suggest_skus(codes: DataFrame, code_col: str, catalog: DataFrame) -> DataFrame:
    """The codes that the catalog lacks, each with the SKU of the closest alias and its Levenshtein distance.

    Ties go to the smallest SKU; both are NULL when the catalog is empty. The aliases travel as one array value, so the
    catalog must be a list of products, not a table that grows with usage.
    """
    index = sku_catalog_index(catalog)
    unknown = codes.join(index, F.col(code_col) == F.col("_alias"), "left_anti")
    aliases = index.agg(F.collect_list(F.struct("_alias", "_sku"))).scalar()
    closest = F.array_min(F.transform("_aliases", lambda a: F.struct(
        F.levenshtein(F.col(code_col), a["_alias"]).alias("distance"), a["_sku"].alias("sku"))))
    return (unknown.withColumn("_aliases", aliases).withColumn("_closest", closest)
            .select(*codes.columns, F.col("_closest.sku").alias("suggested_sku"), F.col("_closest.distance")))


def resolve_regions(rows: DataFrame, raw_col: str, aliases: DataFrame) -> DataFrame:
    """Add region (slug, or normalised text lower-cased) and matched from the alias table."""
    index = aliases.groupBy(F.col("alias").alias("_alias")).agg(F.min("region").alias("_slug"))
    with_norm = rows.withColumn("_norm", normalise_region(F.col(raw_col)))
    joined = with_norm.join(index, with_norm["_norm"] == index["_alias"], "left")
    return (joined.withColumn("matched", F.col("_alias").isNotNull())
            .withColumn("region", F.coalesce(F.col("_slug"), F.lower(F.col("_norm"))))
            .drop("_alias", "_slug", "_norm"))


def resolve_allocation(rows: DataFrame, department_col: str, project_col: str, master: DataFrame) -> DataFrame:
    """Add department, project and allocation_valid from the organisation master table.

    An active match gives its canonical value; no match or an inactive one gives UNALLOCATED.
    """
    keys = master.select("key_kind", "alias", "canonical", "active").distinct()
    depts = keys.where(F.col("key_kind") == "DEPARTMENT").select(
        F.col("alias").alias("_d_alias"), F.col("canonical").alias("_d_canon"), F.col("active").alias("_d_active"))
    projs = keys.where(F.col("key_kind") == "PROJECT").select(
        F.col("alias").alias("_p_alias"), F.col("canonical").alias("_p_canon"), F.col("active").alias("_p_active"))
    keyed = rows.withColumn("_d_key", department_key(F.col(department_col))) \
                .withColumn("_p_key", project_key(F.col(project_col)))
    joined = (keyed.join(depts, keyed["_d_key"] == depts["_d_alias"], "left")
              .join(projs, F.col("_p_key") == projs["_p_alias"], "left"))
    dept = F.when(F.coalesce(F.col("_d_active"), F.lit(False)), F.col("_d_canon")).otherwise(F.lit(vocab.UNALLOCATED))
    proj = F.when(F.coalesce(F.col("_p_active"), F.lit(False)), F.col("_p_canon")).otherwise(F.lit(vocab.UNALLOCATED))
    return (joined.withColumn("department", dept).withColumn("project", proj)
            .withColumn("allocation_valid", (F.col("department") != vocab.UNALLOCATED)
                        & (F.col("project") != vocab.UNALLOCATED))
            .drop("_d_key", "_p_key", "_d_alias", "_d_canon", "_d_active", "_p_alias", "_p_canon", "_p_active"))
