"""From raw documents to token files, one stage after another.

Each stage reads what the one before it wrote: toxic documents go, one document
of each near-duplicate group stays, documents with benchmark items go, sources
are mixed to their target weights, and the result becomes token files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.decontamination import find_benchmark_items
from wayfare.llm.mixing import mix_documents
from wayfare.llm.similar_documents import similar_groups
from wayfare.llm.token_files import token_file_digest
from wayfare.llm.toxicity import learn_lexicon, score_texts
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below a half; null texts count as empty."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_texts(docs.select(F.struct("*").alias("row"), "text"), lexicon)
    return scored.where("score < 0.5").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; null and empty texts
    are like no other. Rows are numbered in a stored table, so that the numbers
    stay, for document ids may be missing or repeated; it is compressed well, for
    it holds all texts once more."""
    path = scratch_path(spark, "numbered-documents")
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).write.option(
        "compression", "zstd").parquet(path)
    numbered = spark.read.parquet(path)
    groups = similar_groups(spark, numbered.select(F.col("number").alias("doc_id"), "row.text"))
    kept = groups.where("doc_id = class_id").select(F.col("doc_id").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none.
    Texts decide, not ids: equal texts go or stay together."""
    text_hash = F.xxhash64("text")
    found = find_benchmark_items(spark, docs.select(text_hash.alias("doc_id"), "text"),
                                 spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct().withColumnRenamed("doc_id", "_found"),
                     text_hash == F.col("_found"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets."""
    return mix_documents(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; one row per document with its place in them."""
    return token_file_digest(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_items),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_and_reload(spark, stage(spark, docs, sf_dir), scratch_path(spark, f"stage-{name}"))
    return docs
