from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starsift.functions.text import WHITE_SPACE
from starsift.operators import components
from starsift.operators.duplicates import find_duplicate_groups
from starsift.plans.quality import duplicate_groups
from starsift.schemas import RAW
from tests.tables import make_df, table_rows, collect_tuples


def reference_duplicate_groups(rows: list[dict]) -> list[tuple[int, int, int]]:
    adjacency = defaultdict(list)
    for row in rows:
        text = (row.get("review") or "").strip(WHITE_SPACE).lower()
        keys = [("text", row.get("bank"), text)] if text else []
        keys += [] if row["review_id"] is None else [("id", row["review_id"])]
        for key in keys:
            adjacency[key].append(row["row_no"])
            adjacency[row["row_no"]].append(key)

    assignments = {}
    for root in sorted(row["row_no"] for row in rows):
        if root not in assignments:
            visited, frontier = set(), {root}
            while frontier:
                visited |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in adjacency[node]
                } - visited
            members = [node for node in visited if isinstance(node, int)]
            assignments.update(
                {member: (member, root, len(members)) for member in members}
            )
    return sorted(assignments.values())


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_duplicate_groups_match_reference_bfs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = reference_duplicate_groups(table_rows(folder, "raw_reviews"))
    assert collect_tuples(duplicate_groups(spark, folder)) == expected


def test_unmatched_rows_form_singleton_groups(spark):
    raw_df = make_df(spark, RAW.schema, [(1, " "), (2, " "), (3, None), (4, "a")])
    assert collect_tuples(find_duplicate_groups(raw_df)) == [
        (n, n, 1) for n in (1, 2, 3, 4)
    ]


def test_groups_long_chains_and_hubs_across_partitions(spark, monkeypatch, settings):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 40)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    chain = [
        {"review_id": f"c{n // 2}", "review": f"c{(n + 1) // 2}"} for n in range(600)
    ]
    del chain[400]
    hub = [
        {"review_id": f"h{n // 2}", "review": f"h{n % 4 and n // 4}"}
        for n in range(300)
    ]
    row_numbers = random.Random(4).sample(range(-500, 5000), 899)
    rows = [{"row_no": row_no, **row} for row_no, row in zip(row_numbers, chain + hub)]
    assert collect_tuples(
        find_duplicate_groups(make_df(spark, RAW.schema, rows))
    ) == reference_duplicate_groups(rows)
