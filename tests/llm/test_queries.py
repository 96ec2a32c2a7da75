"""The corpus queries over small folders of tables, against plain models of what they return.

All texts, urls and vectors here are made up for the tests, or changed on purpose.
"""

import base64
import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamkeel.llm import queries

NAN, INF = float("nan"), float("inf")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folder_of(scratch_dir: str, **tables) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_nearest_embeddings_take_whole_steps_and_finite_vectors(spark, scratch_dir):
    rows = [(i, [math.sin(i * j) for j in range(1, 5)]) for i in range(0, 130)]
    rows += [(150, None), (200, [1.0, None, 1.0, 1.0]), (250, [1.0, NAN, 1.0, 1.0]), (300, [INF, 1.0, 1.0, 1.0]), (350, [-0.001] * 4), (351, [0.999 / 256] * 4)]
    folder = folder_of(scratch_dir, embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for query in (0, 50, 100, 350):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r)[:4] for r in queries.nearest_embeddings(spark, folder).collect()} == want


def test_archived_pages_state_full_payloads(spark, scratch_dir):
    rows = [(5, "http://a/", "x"), (2, "http://b/", "x"), (3, None, None), (9, "http://c/", ""), (4, "http://d/", "é")]
    folder = folder_of(scratch_dir, pages=spark.createDataFrame(rows, "page_id long, url string, html string"))
    first = {"x": 2, "": 3, "é": 4}
    want = set()
    for i, _, html in rows:
        body, response = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.add((i, len(body), digest, "response" if i == response else "revisit", None if i == response else response))
    assert {tuple(r) for r in queries.archived_pages(spark, folder).collect()} == want


def test_digests_of_texts(spark, scratch_dir):
    passage = " ".join(f"w{i}" for i in range(25))
    texts = {1: f"{passage}\n end", 2: None, 3: "", 4: f"start  {passage}", 5: "ÀB c'est  ça \U0001f642\n"}
    folder = folder_of(scratch_dir, documents=spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    kept = {i: " ".join((t or "").split()) for i, t in texts.items()} | {4: "start"}
    found = {r.doc_id: r for r in queries.documents_without_repeats(spark, folder).collect()}
    assert {i: r.kept_sha256 for i, r in found.items()} == {i: sha256(t) for i, t in kept.items()}
    found = {r.doc_id: r for r in queries.byte_bpe_round_trip(spark, folder).collect()}
    assert {i: r.decoded_sha256 for i, r in found.items()} == {i: sha256(t or "") for i, t in texts.items()}
    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found.values())
    assert found[2].fingerprint == found[3].fingerprint == "0" * 16 and found[3].component_id == 2


@pytest.mark.parametrize("query, table, answer", [("document_quality", "labels", "quality"), ("document_languages", "documents", "lang")])
def test_answers_of_held_out_documents_are_not_learnt(spark, data_root, scratch_dir, query, table, answer):
    tables = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "labels")}
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    wrong = F.when(held_out, F.lit("0" if answer == "quality" else "xx").cast(tables[table].schema[answer].dataType))
    changed = tables | {table: tables[table].withColumn(answer, wrong.otherwise(F.col(answer)))}
    run = getattr(queries, query)
    before = {r.doc_id: r for r in run(spark, f"{data_root}/sf0.001").collect()}
    after = {r.doc_id: r for r in run(spark, folder_of(scratch_dir, **changed)).collect()}
    assert {i: r.held_out for i, r in before.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in before}
    assert {i: r.score for i, r in after.items()} == pytest.approx({i: r.score for i, r in before.items()})


def test_pipeline_keeps_one_of_two_copies(spark, data_root, scratch_dir):
    tables = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    docs = tables["documents"]
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    folder = folder_of(scratch_dir, **tables | {"documents": docs.union(copies)})
    assert [name for name, _ in corpus_pipeline.STAGES][:2] == ["quality classifier", "line dedup"]
    found = [r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()]
    assert len(found) == len(set(found)) > docs.count() / 4 and max(found) < 1_000_000
