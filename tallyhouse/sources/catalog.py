"""Register warehouse tables as persistent views in a Spark catalog database.

Each view is backed by an external table with one partition per data directory. The view selects
the current directories, so replacing it atomically switches readers to the next version.
"""

import hashlib

from pyspark.sql import SparkSession

from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.tables import DELETED, PARTITION_COLUMN, Table


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Quote and join name parts into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, warehouse_folder: str) -> None:
    """Create the warehouse's catalog database if it does not exist."""
    location = sql_text(qualify_path(spark, f"{warehouse_folder}/catalog"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {location}")


def external_table_name(database: str, view: str, *hash_inputs: object) -> str:
    """Return the name of a view's backing external table, suffixed with a hash of the inputs."""
    digest = hashlib.sha256(" ".join(map(str, hash_inputs)).encode()).hexdigest()[:12]
    return sql_name(database, f"{view}_files_{digest}")


def create_or_replace_view(database: str, name: str, table: Table) -> None:
    """Create or replace the view ``database.name`` over this table version.

    For time-partitioned tables, the view also exposes ``part``, the start date of each row's
    period. Filtering on it enables partition pruning.
    """
    spark = table.spark
    root = qualify_path(table.spark, table.root)
    create_database(spark, database, root.rpartition("/")[0])
    schema = ", ".join(
        f"{sql_name(c.name)} {c.dataType.simpleString()}" for c in table.schema
    )
    external_table = external_table_name(database, name, root, schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema}, {PARTITION_COLUMN} string, folder string) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}, folder) LOCATION {sql_text(root)}"
    )
    locations = {
        hashlib.sha256(folder.encode()).hexdigest()[:32]: (
            partition,
            f"{root}/{folder}",
        )
        for partition, folders in table.partitions.items()
        for folder in folders
    }
    if locations:
        partition_specs = " ".join(
            f"PARTITION ({PARTITION_COLUMN} = {sql_text(partition)}, folder = '{folder_hash}') "
            f"LOCATION {sql_text(path)}"
            for folder_hash, (partition, path) in locations.items()
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")

    columns = patch_columns = ", ".join(map(sql_name, table.schema.names))
    if table.layout is not None and table.layout.time_column is not None:
        columns += f", try_cast({PARTITION_COLUMN} AS date) AS {PARTITION_COLUMN}"
        patch_columns += f", {table.layout.label}"
    current_hashes = ", ".join(map(sql_text, locations or [""]))
    query = f"SELECT {columns} FROM {external_table} WHERE folder IN ({current_hashes})"
    join_condition = " AND ".join(
        f"old.{key} <=> new.{key}" for key in map(sql_name, table.key)
    )
    for folder in table.patches:
        patch = sql_name("parquet", f"{root}/{folder}")
        query = (
            f"SELECT * FROM ({query}) old LEFT ANTI JOIN {patch} new ON {join_condition} "
            f"UNION ALL SELECT {patch_columns} FROM {patch} WHERE NOT {DELETED}"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {sql_name(database, name)} AS {query}")
