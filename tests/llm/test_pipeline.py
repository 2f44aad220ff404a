from __future__ import annotations

import random

import corpus_pipeline
from starsift.sources.scratch import stage
from tests.llm.brute_force import id_bytes
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose, with_clashing_columns
from tests.tables import make_df, collect_tuples


def write_folder(spark, folder, rows, labels) -> str:
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, byte_ids):
    rng = random.Random(0)
    clean = {doc_id: generate_prose(rng, rng.randint(60, 700)) for doc_id in range(150)}
    clean[150] = generate_prose(rng, 150_000)
    # Synthetic junk and spam documents.
    junk = {n: generate_prose(rng, 60).replace(" ", "### ") for n in range(200, 230)}
    spam = {
        n: generate_prose(rng, 60).replace(" ", " buy pills ") for n in range(300, 330)
    }
    duplicates = {
        400: clean[0],
        401: clean[0],
        402: clean[1].replace(" ", "  "),
        None: clean[2],
    }
    duplicates[403] = f"{clean[150]} edited"
    invalid = {500: None, 501: "", 502: "too short"}
    rows = [*(clean | junk | spam | duplicates | invalid).items(), (3, clean[3])]
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | junk | spam if doc_id % 5
    ]
    folder = write_folder(spark, tmp_path, rows, labels)

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs_df.columns
    expected_by_stage = [clean | spam | duplicates, clean | duplicates, clean]
    for (_, apply_stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = stage(apply_stage(spark, docs_df, folder))
        assert (
            docs_df.columns == columns
            and dict(collect_tuples(docs_df, "doc_id", "text")) == expected
        )

    token_bytes_by_doc = dict.fromkeys(clean, b"")
    for doc_id, _, ids in collect_tuples(
        corpus_pipeline.run(spark, folder), "doc_id", "piece", "ids"
    ):
        token_bytes_by_doc[doc_id] += ids
    assert token_bytes_by_doc == {
        doc_id: id_bytes([*byte_ids(text), 2]) for doc_id, text in clean.items()
    }


def test_empty_tables(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], []))
        )
        == []
    )
