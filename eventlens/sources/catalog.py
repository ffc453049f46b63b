"""Catalog tables: configure a named catalog and scan tables by three-part name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def configure_catalog(spark: SparkSession, name: str, implementation: str,
                      options: Mapping[str, str] | None = None) -> None:
    """Register catalog ``name`` (for example an Iceberg ``SparkCatalog`` with its
    ``type`` and ``warehouse`` options); tables are then addressed as
    ``name.database.table``. The catalog's classes must be on the class path."""
    spark.conf.set(f"spark.sql.catalog.{name}", implementation)
    for k, v in (options or {}).items():
        spark.conf.set(f"spark.sql.catalog.{name}.{k}", v)


def catalog_table_scan(spark: SparkSession, identifier: str) -> DataFrame:
    """Full scan of a table by its (up to three-part) name; no filter, no time travel."""
    return spark.table(identifier)
