"""Register tables in the Spark catalog so readers can query them by name without knowing the storage layout.

Each table is external and partitioned by `load` plus its own partition columns. Spark reads only the partitions listed
in the catalog, and only committed loads are registered. Output from a failed attempt is therefore never read, even
though it shares the table's directory, and filters on partition columns benefit from partition pruning.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import SparkSession

from schemewatch.operators.frames import as_struct
from schemewatch.storage import files
from schemewatch.storage.tables import Table


def _quote_literal(text: str) -> str:
    escaped = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
    return f"'{escaped}'"


def _location_literal(spark: SparkSession, path: str) -> str:
    return _quote_literal(unquote(files.to_qualified_uri(spark, path)))


def _iter_partition_clauses(
    table: Table, partition_values: dict[str, str], folder: str
) -> Iterator[str]:
    """Yield a PARTITION clause for each partition under `folder`, given the partition values in its path."""
    if len(partition_values) > len(table.partition_by):
        partition_spec = ", ".join(
            f"{column} = {_quote_literal(value)}"
            for column, value in partition_values.items()
        )
        yield f"PARTITION ({partition_spec}) LOCATION {_location_literal(table.spark, folder)}"
        return
    for name in files.list_names(table.spark, folder):
        column, _, value = name.partition("=")
        if column in table.partition_by:
            yield from _iter_partition_clauses(
                table, partition_values | {column: unquote(value)}, f"{folder}/{name}"
            )


def _register_table(table: Table, name: str) -> None:
    spark = table.spark
    location = _location_literal(table.spark, table.path)
    location_hash = hashlib.sha256(location.encode()).hexdigest()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({as_struct(table.schema).toDDL()}, load string) USING parquet "
        f"PARTITIONED BY ({', '.join(['load', *table.partition_by])}) LOCATION {location} "
        f"TBLPROPERTIES (loads_from = '{location_hash}')"
    )
    if (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get("loads_from")
        != location_hash
    ):
        raise ValueError(f"the catalog already has another table named {name}")
    registered_loads = {
        path.split("/")[0].removeprefix("load=")
        for (path,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    new_loads = sorted(table.counted_loads() - registered_loads)
    folders = table.loads()
    if clauses := [
        clause
        for load_id in new_loads
        for clause in _iter_partition_clauses(
            table, {"load": load_id}, folders[load_id]
        )
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def register_tables(
    spark: SparkSession, database: str, database_location: str, tables: Iterable[Table]
) -> None:
    """Create the database and tables if they do not exist, and register new loads one table at a time.

    Dropping the database deletes `database_location`, so it must not contain data. The tables' files are unaffected.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"{database!r} cannot name a database: use letters, digits and '_'"
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_location_literal(spark, database_location)}"
    )
    for table in tables:
        _register_table(table, f"`{database}`.{basename(table.path)}")
