"""Insert, update and delete rows in the store while enforcing its schema constraints.

A change is rejected entirely if it would introduce a constraint violation. Existing violations do
not block a change, so they can be fixed one at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, zeroifnull

from starsift.operators import integrity
from starsift.operators.loading import exclude_rows
from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import ScratchTable
from starsift.sources.store import ReviewStore


class ConstraintError(ValueError):
    """Raised when a change would violate a store constraint. No part of the change is applied."""


class ChangeSet(NamedTuple):
    """Staged ``added`` rows that replace the ``removed`` rows, or all rows if that is None."""

    added: DataFrame
    removed: DataFrame | None

    def applied_to(self, df: DataFrame) -> DataFrame:
        if self.removed is None:
            return self.added
        return exclude_rows(df, self.removed).unionByName(self.added)


def edit_reviews(store: ReviewStore, changes: ChangeSet) -> None:
    """Apply review changes, which must include ``feed_id``, rewriting only affected partitions."""
    if not changes.added.isEmpty():
        stored = store.reviews.slices_holding(changes.added.select("review_id"))
        banks = store.banks.read().select("bank_id").distinct()
        with ScratchTable(banks) as bank_ids:
            _check_constraints(
                changes,
                stored,
                "review_id",
                lambda df: integrity.constraint_violations(df, bank_ids),
            )
    if changes.removed is None:
        store.reviews.replace(changes.added)
    else:
        store.reviews.exchange(changes.removed, changes.added)


def edit_banks(
    store: ReviewStore, changes: ChangeSet, *, cascade: bool = False
) -> None:
    """Apply bank changes. Deleting a bank with reviews requires ``cascade``, which deletes both.

    Reviews are deleted first, so an interruption can leave a bank without reviews but never
    orphaned reviews.
    """
    banks = store.banks.read()
    _check_constraints(changes, banks, "bank_id", integrity.bank_violations)
    remaining = changes.applied_to(banks)
    with ScratchTable(
        banks.select("bank_id").subtract(remaining.select("bank_id"))
    ) as deleted_ids:
        orphans = lookup_join(
            store.reviews.slices_holding(deleted_ids), deleted_ids, ["bank_id"], "semi"
        )
        if not orphans.isEmpty():
            if not cascade:
                bank_id = orphans.agg(F.min("bank_id")).first()[0]
                raise ConstraintError(f"Bank {bank_id} still has reviews")
            store.reviews.remove_banks(deleted_ids)
    store.banks.replace(remaining)


def _check_constraints(
    changes: ChangeSet,
    stored: DataFrame,
    key: str,
    find_violations: Callable[[DataFrame], DataFrame],
) -> None:
    """Raise on new violations. Only rows that share a key with an added row need checking."""
    if not changes.added.filter(isnull(key)).isEmpty():
        raise ConstraintError(
            f"The change breaks constraints: null_id, a row without {key}"
        )
    with ScratchTable(
        lookup_join(stored, changes.added.select(key), [key], "semi")
    ) as affected:
        baseline = find_violations(affected).withColumnRenamed("bad_rows", "known")
        violations = find_violations(changes.applied_to(affected)).join(
            baseline, [key, "rule"], "left"
        )
        new_violations = violations.filter(col("bad_rows") > zeroifnull("known"))
        violated_rules = sorted(
            new_violations.groupBy("rule").agg(count("*"), F.min(key)).collect()
        )
    if violated_rules:
        details = "; ".join(
            f"{rule} in {n}, from {key} {min_key} on"
            for rule, n, min_key in violated_rules
        )
        raise ConstraintError(f"The change breaks constraints: {details}")
