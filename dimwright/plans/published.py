"""Read the latest published customer tables for reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimwright.model.control import CONNECTION_CONFIG, EXECUTION_LOG, LOG_EVENTS
from dimwright.model.customer import (
    CUSTOMER,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.model.schema import TableSchema
from dimwright.plans.warehouse import Warehouse
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.tables import read_delivered, read_table, table_path


def current_table(
    spark: SparkSession, data_dir: str, warehouse: str | None, schema: TableSchema
) -> DataFrame:
    """Read a published table from the ``warehouse`` folder, falling back to ``data_dir``.

    Log tables are the union of the logs in ``data_dir``, if any, and those in the warehouse.
    """
    if warehouse is not None:
        if not HadoopFolder(spark, warehouse).exists():
            raise FileNotFoundError(f"There is no warehouse at {warehouse}")
        customer_warehouse = Warehouse(spark, warehouse, CUSTOMER)
        log_readers = {
            EXECUTION_LOG: customer_warehouse.journal.read,
            LOG_EVENTS: customer_warehouse.journal.events,
        }
        tables = {
            DIM_CUSTOMER: customer_warehouse.dimension,
            STAGING_CUSTOMER: customer_warehouse.staging,
            CONNECTION_CONFIG: customer_warehouse.connections,
        }
        if schema in log_readers:
            if not HadoopFolder(spark, table_path(data_dir, schema)).exists():
                return log_readers[schema]()
            return read_table(spark, data_dir, schema).unionByName(
                log_readers[schema]()
            )
        if schema in tables and (version := tables[schema].current()).number:
            return tables[schema].read(version)
    return (read_delivered if schema is SOURCE_CUSTOMER else read_table)(
        spark, data_dir, schema
    )


def current_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None, *schemas: TableSchema
) -> list[DataFrame]:
    """Read multiple tables using ``current_table``."""
    return [current_table(spark, data_dir, warehouse, schema) for schema in schemas]
