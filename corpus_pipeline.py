"""Turns a table of raw documents into packed training sequences.

Each stage takes what the one before it kept, written as a table in between:

1. language ID drops documents whose language is not recognised;
2. lines that stand on many sites are removed, but for their first document;
3. of each group of near duplicates one document stays;
4. documents that hold a benchmark item are dropped;
5. the rest is tokenized and packed into sequences of a fixed size.

A document with a null text has no language and goes in the first stage.  Extra
columns stay with their documents up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.decontamination import remove_contaminated
from clickweave.llm.language import fit_languages, identify_languages
from clickweave.llm.line_spread import remove_shared_lines
from clickweave.llm.packing import pack_documents
from clickweave.llm.simhash import keep_one_per_group
from clickweave.session import checkpointed


def recognised_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is recognised; the model is trained on those
    that name theirs."""
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), fit_languages(docs))
    return found.where("accepted").select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that many sites share; those of which nothing
    else is left are dropped."""
    cleaned = remove_shared_lines(docs).where("n_removed = 0 or clean_text rlike '[^ \\\\t-\\\\r]'")
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(row.alias("row")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document, with their places in the sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", recognised_languages),
    ("line dedup", without_shared_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, tables), "stage")
    return STAGES[-1][1](spark, docs, tables)
