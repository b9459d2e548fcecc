"""Ad hoc SQL over the flat tables, registered as temporary views by name.

Parameters are bound with Spark's named parameter markers (`:name`), never pasted
into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblioflat import catalog
from biblioflat.plans.flat_tables import flat_table
from biblioflat.sources.tables_io import path_exists, table_path

# How many works of each type appeared in each year from :since on, and how many of them cite nothing.
WORKS_WITHOUT_REFERENCES_SQL = """
SELECT w.publication_year, w.type, count(*) AS n_works, count_if(r.work_id IS NULL) AS n_without_references
FROM works AS w LEFT JOIN (SELECT DISTINCT work_id FROM works_referenced_works) AS r ON r.work_id = w.id
WHERE w.publication_year >= :since
GROUP BY ALL
"""


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_written(spark: SparkSession, directory: str) -> list[str]:
    """Register every written flat table found in `directory`; returns their names."""
    found = []
    for name in catalog.TABLES:
        path = table_path(directory, name)
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            found.append(name)
    return found


def register_derived(spark: SparkSession, root: str) -> None:
    """Register all 33 flat tables derived lazily from the snapshot records under `root`."""
    register_tables(spark, {name: flat_table(spark, root, name) for name in catalog.TABLES})


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the registered views with bound named parameters."""
    return spark.sql(sql, args=args or {})


def sql_over_tables(spark: SparkSession, root: str, sql: str = WORKS_WITHOUT_REFERENCES_SQL,
                    args: dict | None = None) -> DataFrame:
    """Ad hoc SQL over the flat tables of the snapshot under `root`."""
    register_derived(spark, root)
    return run_sql(spark, sql, args if args is not None else {"since": 2000})
