"""Register the star schema tables for SQL so that date filters prune the fact table's month partitions.

Reports join facts to `dim_date` on `date_key`, but facts are partitioned by month, so Spark cannot prune
partitions on its own. Two views enable pruning while returning exactly the stored rows:

- `dim_date` derives its attributes from `date_key`. A filter on year or month then becomes a filter on
  the join key, which the optimizer propagates across the join.
- `fact_flight` takes its `date_key` from a small lookup of the days in the stored months, joined on month and
  day. The filter is pushed down to that lookup, and dynamic partition pruning scans only the matching months.
"""

from collections.abc import Collection

from skyledger.warehouse.layout import MONTH_COLUMN
from skyledger.warehouse.schema import DIM_DATE, FACT_FLIGHT, STAR_TABLES
from skyledger.warehouse.store import Warehouse

_DATE_PART_EXPRS = {
    "year": "int(date_key div 10000)",
    "month": "int(date_key div 100) % 100",
    "day": "date_key % 100",
}
_FULL_DATE_EXPR = (
    f"date(try_make_timestamp_ntz({', '.join(_DATE_PART_EXPRS.values())}, 0, 0, 0))"
)
_DATE_ATTRIBUTE_EXPRS = {
    **_DATE_PART_EXPRS,
    "quarter": f"int(({_DATE_PART_EXPRS['month']} + 2) div 3)",
    "full_date": _FULL_DATE_EXPR,
    "month_name": f"date_format({_FULL_DATE_EXPR}, 'MMMM')",
    "day_name": f"date_format({_FULL_DATE_EXPR}, 'EEEE')",
}


def register_temp_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of the six tables as temporary views in the session."""
    spark = warehouse.spark
    table_dfs = {table: warehouse.read(table) for table in STAR_TABLES}
    if month_paths := warehouse.month_folders():
        # Months may be spread across several version directories, which are not partition directories.
        read_options = {
            "basePath": f"{warehouse.path}/{FACT_FLIGHT.name}",
            "ignoreInvalidPartitionPaths": True,
        }
        reader = spark.read.schema(
            f"{FACT_FLIGHT.columns}, {MONTH_COLUMN} int"
        ).options(**read_options)
        facts_df = reader.parquet(
            *(path for paths in month_paths.values() for path in paths)
        )
        table_dfs[FACT_FLIGHT] = spark.sql(
            _build_fact_view_sql("{files}", month_paths), files=facts_df
        )
        table_dfs[DIM_DATE] = spark.sql(
            _build_date_view_sql("{files}", warehouse), files=table_dfs[DIM_DATE]
        )
    for table, df in table_dfs.items():
        df.createOrReplaceTempView(table.name)


def register(warehouse: Warehouse, database: str) -> None:
    """Register the six tables in the session catalog for other tools. Rerun after a load or repair.

    `fact_flight` and `dim_date` are views over the external tables `fact_flight_files`, which has one
    partition per month directory, and `dim_date_files`.
    """
    spark = warehouse.create().spark
    month_paths = warehouse.month_folders()
    database = ".".join(f"`{part.replace('`', '``')}`" for part in database.split("."))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in STAR_TABLES:
        table_name = f"{database}.{table.name}{'_files' if table in (FACT_FLIGHT, DIM_DATE) else ''}"
        if table is FACT_FLIGHT:
            _register_month_partitions(warehouse, table_name, month_paths)
        else:
            create_sql = f"CREATE TABLE IF NOT EXISTS {table_name} ({table.columns}) USING parquet"
            for statement in (create_sql, f"ALTER TABLE {table_name} SET"):
                spark.sql(
                    f"{statement} LOCATION :folder",
                    {"folder": warehouse.location(table)},
                )
        spark.catalog.refreshTable(table_name)
    fact_view, date_view = (
        f"{database}.{table.name}" for table in (FACT_FLIGHT, DIM_DATE)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {fact_view} AS {_build_fact_view_sql(f'{fact_view}_files', month_paths)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {date_view} AS {_build_date_view_sql(f'{date_view}_files', warehouse)}"
    )


def _register_month_partitions(
    warehouse: Warehouse, table_name: str, month_paths: dict[int | None, list[str]]
) -> None:
    spark = warehouse.spark
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({FACT_FLIGHT.columns}, {MONTH_COLUMN} int, version string) "
        f"USING parquet PARTITIONED BY ({MONTH_COLUMN}, version) LOCATION :folder",
        {"folder": f"{warehouse.path}/{FACT_FLIGHT.name}"},
    )
    # Dropping a partition deletes its files unless the table is external.
    if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(f"{table_name} is some other table")

    def format_spec(month: int | str | None, version: str) -> str:
        return f"PARTITION ({MONTH_COLUMN} = {month if str(month)[-1].isdigit() else 'null'}, version = '{version}')"

    expected = {
        format_spec(month, path.split("/")[-2]): path
        for month in month_paths
        for path in month_paths[month]
    }
    catalog_partitions = [
        row[0].split("/")
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    ]
    registered = {
        format_spec(*(part.partition("=")[2] for part in parts))
        for parts in catalog_partitions
    }
    if stale := registered - set(expected):
        spark.sql(f"ALTER TABLE {table_name} DROP {', '.join(stale)}")
    if missing := sorted(set(expected) - registered):
        clauses = " ".join(
            f"{spec} LOCATION :folder{n}" for n, spec in enumerate(missing)
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD {clauses}",
            {f"folder{n}": expected[s] for n, s in enumerate(missing)},
        )


def _build_fact_view_sql(source_table: str, months: Collection[int | None]) -> str:
    """Build the fact view SQL with a day lookup of 100 rows per month.

    Falls back to a plain view if there are no months or any month key is null or non-positive.
    """
    if not months or not all(month and month > 0 for month in months):
        return f"SELECT {', '.join(FACT_FLIGHT.schema.names)} FROM {source_table}"
    columns = ", ".join(
        "days.date_key" if name == "date_key" else name
        for name in FACT_FLIGHT.schema.names
    )
    month_expr = f"array({', '.join(map(str, months))})[int(id div 100)]"
    days_sql = f"""
        SELECT {month_expr} AS {MONTH_COLUMN}, try_add({month_expr} * 100, int(id % 100)) AS date_key
        FROM range(0, {100 * len(months)}, 1, 1)"""
    return f"""
        SELECT /*+ BROADCAST(days) */ {columns}
        FROM {source_table} AS facts
        JOIN ({days_sql}) AS days ON facts.{MONTH_COLUMN} = days.{MONTH_COLUMN} AND facts.date_key = days.date_key"""


def _build_date_view_sql(source_table: str, warehouse: Warehouse) -> str:
    """Build the date view SQL, deriving each attribute from `date_key` if that matches all stored values.

    An attribute that another loader populated differently, such as a fiscal quarter, is read as stored.
    """
    checks = (
        f"bool_and({name} <=> ({expr})) AS {name}"
        for name, expr in _DATE_ATTRIBUTE_EXPRS.items()
    )
    derivable = warehouse.read(DIM_DATE).selectExpr(*checks).first().asDict()
    columns = (
        f"{_DATE_ATTRIBUTE_EXPRS[name]} AS {name}" if derivable.get(name) else name
        for name in DIM_DATE.schema.names
    )
    return f"SELECT {', '.join(columns)} FROM {source_table}"
