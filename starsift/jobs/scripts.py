"""The SQL job: run a script against the store's ``banks`` and ``reviews`` catalog tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starsift.jobs.results import JobResult
from starsift.jobs.sql_writes import run_statement
from starsift.schemas import DOUBLE, LONG, TEXT, schema
from starsift.sources.datasets import write_dataset
from starsift.sources.scratch import stage
from starsift.sources.statements import only_reads, statements_of
from starsift.sources.store import ReviewStore

# Reports the total count, each bank's count and mean rating, and missing values in key columns.
VERIFICATION_SCRIPT = (files(__package__) / "verification.sql").read_text("utf-8")
# Deletes or repairs reviews that violate a constraint.
REPAIR_SCRIPT = (files(__package__) / "repairs.sql").read_text("utf-8")

_MEASURES_SCHEMA = schema(measure=TEXT, bank_id=LONG, bank_name=TEXT, value=DOUBLE)


def run_script(
    store: ReviewStore,
    script: str = VERIFICATION_SCRIPT,
    *,
    database: str | None = None,
    output_path: str | None = None,
) -> JobResult:
    """Run a Spark SQL script and return its results in order as reports ``statement_1`` and so on.

    ``JobResult.rows`` is the last result. With ``output_path``, each result is saved as Parquet.

    A script may insert, update and delete banks and reviews. Each such statement is atomic, and
    each query reflects the state of the tables at its position in the script.
    """
    statements = statements_of(script)
    results = []
    num_materialized = 0
    if not statements:
        raise ValueError("The script has no statement")
    catalog_db = store.in_catalog(database)
    with catalog_db.in_use():
        for statement in statements:
            if not only_reads(statement):
                results[num_materialized:] = map(
                    _materialize_result, results[num_materialized:]
                )
                num_materialized = len(results) + 1
            results.append(run_statement(store, catalog_db, statement))

    reports = {}
    for statement_no, df in enumerate(results, start=1):
        if output_path and df.columns:
            # Reading the written files back would not preserve row order.
            df = df if statement_no <= num_materialized else _materialize_result(df)
            write_dataset(df, f"{output_path}/statement_{statement_no}.parquet")
        reports[f"statement_{statement_no}"] = df
    return JobResult(df, reports, in_order=True)


def _materialize_result(result: DataFrame) -> DataFrame:
    """Evaluate a query eagerly and only once, preserving row order and duplicate column names."""
    renamed = result.toDF(*[f"_{i}" for i in range(len(result.columns))])
    staged = stage(renamed.withColumn("place", monotonically_increasing_id()))
    return staged.orderBy("place").drop("place").toDF(*result.columns)


def as_measures(results: Iterable[DataFrame]) -> DataFrame:
    """Unpivot numeric results into one ``measure``/``value`` table, keeping any bank columns."""

    def unpivot_result(df: DataFrame) -> DataFrame:
        bank_cols = [name for name in df.columns if name in ("bank_id", "bank_name")]
        value_cols = [
            col(name).cast(DOUBLE) for name in df.columns if name not in bank_cols
        ]
        return (
            df.select(*bank_cols, *value_cols)
            .unpivot(bank_cols, None, "measure", "value")
            .to(_MEASURES_SCHEMA)
        )

    return reduce(DataFrame.union, map(unpivot_result, results))
