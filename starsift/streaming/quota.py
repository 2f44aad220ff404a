"""Track quotas per run and app in keyed state that holds at most ``quota`` ids per key.

Items are pruned map-side first. Once a single chunk of the feed has ``quota`` distinct items, all
its later items are surplus regardless of what else arrives, so only their count is shuffled.
Review text is never shuffled or stored in state.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from starsift.sources.workers import ship_library

RUN_KEY = ["run_id", "package_id"]

_KEY_SCHEMA = "run_id bigint, package_id string"
_COUNTS_SCHEMA = "accepted bigint, repeats bigint, surplus bigint, filled_at bigint"
_CHUNK_SCHEMA = (
    "item_nos array<bigint>, ids array<string>, undecided array<bigint>, surplus bigint"
)

Item = tuple[int, str | None]


def track_quota_counts(items: DataFrame, quota: int) -> DataFrame:
    """Return an update stream of quota counts for each run and app in a micro-batch.

    Each accepted item also gets a row without counts: its item_no in ``taken``, rank in ``place``.
    """
    schema = StructType.fromDDL(
        f"{_KEY_SCHEMA}, {_COUNTS_SCHEMA}, taken bigint, place bigint"
    )

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            groups = batch.groupby(RUN_KEY, dropna=False)
            yield pd.DataFrame(
                [(*key, *_prune_items(group, quota)) for key, group in groups]
            )

    def apply_quota(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        counts, selected = _update_state(state, chunks, quota)
        ranked = enumerate(selected, start=counts[0] - len(selected) + 1)
        rows = [
            (*key, *[None] * len(counts), item_no, rank)
            for rank, (item_no, _) in ranked
        ]
        yield pd.DataFrame(
            [(*key, *counts, None, None), *rows], columns=schema.names, dtype=object
        )

    ship_library(items.sparkSession)
    item_keys = items.select(*RUN_KEY, "item_no", "review_id")
    return (
        item_keys.mapInPandas(prune_batches, f"{_KEY_SCHEMA}, {_CHUNK_SCHEMA}")
        .groupBy(RUN_KEY)
        .applyInPandasWithState(
            apply_quota,
            outputStructType=schema,
            stateStructType=f"{_COUNTS_SCHEMA}, ids array<string>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def _take_distinct(
    items: Iterable[Item], known_ids: Collection[str], limit: int
) -> list[Item]:
    """Return the first ``limit`` items whose id is null, or is neither known nor a duplicate."""
    selected, seen = [], set(known_ids)
    for item in sorted(items, key=itemgetter(0)):
        if len(selected) == limit:
            break
        if item[1] is None or item[1] not in seen:
            selected.append(item)
            seen.add(item[1])
    return selected


def _prune_items(items: pd.DataFrame, quota: int) -> tuple:
    item_nos = items["item_no"].to_numpy()
    ids = items["review_id"].to_numpy(object, na_value=None)
    selected = _take_distinct(zip(item_nos.tolist(), ids), (), quota)
    undecided = (
        item_nos[item_nos <= selected[-1][0]]
        if 0 < quota == len(selected)
        else item_nos
    )
    columns = [list(map(itemgetter(i), selected)) for i in range(2)]
    return *columns, undecided, len(item_nos) - len(undecided)


def _update_state(
    state: GroupState, chunks: Iterator[pd.DataFrame], quota: int
) -> tuple[tuple, list[Item]]:
    accepted, duplicates, surplus, filled_at, ids = state.getOption or (
        0,
        0,
        0,
        None,
        [],
    )
    remaining, selected, undecided = quota - accepted, [], []
    for chunk in (row for pdf in chunks for row in pdf.itertuples()):
        surplus += chunk.surplus + (0 if remaining else len(chunk.undecided))
        if remaining:
            selected = _take_distinct(
                [*selected, *zip(chunk.item_nos, chunk.ids)], ids, remaining
            )
            undecided.append(chunk.undecided)

    if 0 < remaining == len(selected):
        # Once the quota is reached, the ids are no longer needed in state.
        filled_at, ids = int(selected[-1][0]), []
        over_quota = sum(
            int(np.count_nonzero(item_nos > filled_at)) for item_nos in undecided
        )
    else:
        ids = [*ids, *(item_id for _, item_id in selected if item_id is not None)]
        over_quota = 0
    duplicates += sum(map(len, undecided)) - len(selected) - over_quota
    counts = accepted + len(selected), duplicates, surplus + over_quota, filled_at
    state.update((*counts, ids))
    return counts, selected
