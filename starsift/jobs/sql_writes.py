"""``INSERT``, ``UPDATE``, ``DELETE`` and ``TRUNCATE`` support for the store's catalog tables.

Spark cannot update or delete rows of a Parquet table, and would insert into the live files without
checking constraints. Spark therefore only computes the rows a statement removes and adds, and the
store applies the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift import schemas
from starsift.defaults import DEFAULT_SOURCE
from starsift.jobs.edit import ChangeSet, edit_banks, edit_reviews
from starsift.sources.catalog import CatalogDatabase
from starsift.sources.scratch import stage
from starsift.sources.statements import Write, writes_of
from starsift.sources.store import REVIEW_PARTITIONS_DIR, ReviewStore

_INSERT_OPERATIONS = ("INSERT INTO", "INSERT OVERWRITE")
_UPDATE_DELETE_OPERATIONS = ("UPDATE", "DELETE FROM", "TRUNCATE")
# Table name -> (exposed schema, backing table, full storage schema).
_TABLES = {
    "banks": (schemas.STORED_BANKS, "banks", schemas.STORED_BANKS),
    "reviews": (
        schemas.STORED_REVIEWS,
        REVIEW_PARTITIONS_DIR,
        schemas.STORED_REVIEWS_WITH_FEED_ID,
    ),
}


def run_statement(
    store: ReviewStore, database: CatalogDatabase, statement: str
) -> DataFrame:
    """Run a statement and return its result. Store writes return one row with ``rows_affected``."""
    writes = writes_of(statement)
    targets = [database.own_name(write.table) for write in writes]
    if {*_TABLES, REVIEW_PARTITIONS_DIR}.isdisjoint(targets):
        return store.spark.sql(statement)
    write, table = writes[0], targets[0]
    if (
        len(writes) > 1
        or table not in _TABLES
        or write.verb not in _INSERT_OPERATIONS + _UPDATE_DELETE_OPERATIONS
    ):
        raise ValueError(
            f"The store takes one INSERT, UPDATE, DELETE or TRUNCATE of banks or reviews at a "
            f"time, unlike: {statement}"
        )

    stage_changes = (
        _stage_insert if write.verb in _INSERT_OPERATIONS else _stage_update_or_delete
    )
    changes, rows_affected = stage_changes(store, database, write, table)
    if rows_affected or changes.removed is None:
        if table == "banks":
            edit_banks(store, changes, cascade=write.verb == "DELETE FROM")
        else:
            edit_reviews(store, changes)
    return store.spark.sql(f"SELECT {rows_affected}L AS rows_affected")


def _stage_insert(
    store: ReviewStore, database: CatalogDatabase, write: Write, table: str
) -> tuple[ChangeSet, int]:
    """Insert into an empty staging table with the same schema so Spark resolves names and types."""
    exposed_schema, _, storage_schema = _TABLES[table]
    with database.scratch_table(exposed_schema, {"source": DEFAULT_SOURCE}) as (
        name,
        path,
    ):
        store.spark.sql(write.aimed_at(name))
    added = store.spark.read.schema(storage_schema).parquet(path)
    return (
        ChangeSet(added, added.limit(0) if write.verb == "INSERT INTO" else None),
        added.count(),
    )


def _stage_update_or_delete(
    store: ReviewStore, database: CatalogDatabase, write: Write, table: str
) -> tuple[ChangeSet, int]:
    """Stage the matching rows and any updated values, so both are computed only once."""
    (exposed_schema, backing_table, storage_schema), (alias, assignments, condition) = (
        _TABLES[table],
        write.clauses(),
    )
    if unknown_cols := sorted(assignments.keys() - exposed_schema.names):
        raise ValueError(f"The table {table} has no columns {unknown_cols}")
    if not assignments and condition is None:
        df = store.spark.table(f"{database.name}.{backing_table}")
        return ChangeSet(df.select(storage_schema.names).limit(0), None), df.count()

    select_exprs = [f"struct({', '.join(storage_schema.names)}) AS old"]
    if assignments:
        casts = [
            f"cast(({assignments.get(c.name, c.name)}) AS {c.dataType.simpleString()}) AS {c.name}"
            for c in storage_schema
        ]
        select_exprs.append(f"struct({', '.join(casts)}) AS new")
    matched = stage(store.spark.sql(f"""
        {write.common_tables()} SELECT {', '.join(select_exprs)}
        FROM {database.name}.{backing_table} AS {alias or table}
        WHERE ({'true' if condition is None else condition})
    """))
    removed = matched.select("old.*")
    return (
        ChangeSet(
            matched.select("new.*") if assignments else removed.limit(0), removed
        ),
        matched.count(),
    )
