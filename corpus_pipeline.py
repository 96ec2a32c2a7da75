"""From raw documents to token ids: quality filter, line and document de-duplication, decontamination, encoding.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the steps before it kept, and the folder of the corpus tables.  ``run``
writes every step's result before the next one reads it, so a lost machine
repeats one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.llm.bpe import encode, load_ranks
from streamkeel.llm.decontaminate import contaminated
from streamkeel.llm.line_dedup import drop_boilerplate
from streamkeel.llm.quality import quality_score
from streamkeel.llm.simhash import near_duplicates
from streamkeel.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return docs.where(quality_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")) >= 0.5)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that many documents of one source share."""
    cut = drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    others = near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(others, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' byte-level BPE token ids."""
    return encode(docs, load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unique_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
