"""The operators applied to whole corpus tables: each query takes the session and the tables' folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.llm.bpe import decoded, encode, load_ranks
from streamkeel.llm.decontaminate import contaminated
from streamkeel.llm.fill_in_middle import fill_in_middle
from streamkeel.llm.language_id import language, language_samples
from streamkeel.llm.line_dedup import drop_boilerplate
from streamkeel.llm.periodic_runs import periodic_runs
from streamkeel.llm.quality import quality_score
from streamkeel.llm.repeats import remove_repeats
from streamkeel.llm.simhash import near_duplicates
from streamkeel.llm.token_files import read_token_files, write_token_files
from streamkeel.llm.topk import top_k
from streamkeel.llm.url_filter import filter_urls
from streamkeel.llm.warc import read_archive, write_archive
from streamkeel.session import checkpoint_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles are linked by at most 4 differing bits."""
    found = near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's url by the rules, else by the model learnt from the urls that rules decide."""
    judged = filter_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each 50th embedding, the 5 others with the highest inner product of components in 1/256 steps."""
    parts = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, sf_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), parts.alias("vector"))
    found = top_k(vectors, "id % 50 = 0", k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, learning from the labels outside the held-out third."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    score = quality_score(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the lines cut that over 1% of its source's documents share."""
    return drop_boilerplate(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, copies as revisits of the first, and list the records as read back."""
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(_table(spark, sf_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the benchmark items that it contains; an empty list for a clean one."""
    found = contaminated(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("leaks.item_id").alias("item_ids"), F.array_max("leaks.coverage").alias("coverage")
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every whole document, and the text decoded from them, both as digests."""
    ranks = load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = encode(_table(spark, sf_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def indexed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and list each document as found in them."""
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer = file.read()
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(_table(spark, sf_dir, "documents"), folder, tokenizer, end_id=1)
    return read_token_files(spark, folder)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 20-word passages that also start earlier in the corpus."""
    found = remove_repeats(_table(spark, sf_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, its longest periodic run, and digests of all its runs and of the text with each cut to one period."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, and restore them, both as digests."""
    return fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text"), seed=42, with_text=False)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell every document's language, learning from the documents outside the held-out third."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    found = language(language_samples(docs.where(~held_out)), F.col("text"))
    told = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return told.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")
