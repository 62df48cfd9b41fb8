"""The corpus operators as jobs over stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.llm import collocations, jaccard_join, licenses, near_vectors, packing, quality, repeated_passages, source_mix, top_k, url_rules, warc
from courierscope.sources.tables import read_table
from courierscope.workspace import new_work_dir

#: Host, path and verdict of the rules that judge crawled pages.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Texts that score lower are rejected.
LEAST_QUALITY = 0.7


def tokenizer_path() -> str:
    """The word-end BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of an earlier one or of their own, with their texts without it."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), within=True)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors.near_vector_components(read_table(spark, folder, "embeddings"), 0.95)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl rules on every page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, folder, "documents"), words=3, percent=90)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read these back, and list their records."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return source_mix.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, on whole numbers."""
    embeddings = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = embeddings.where(finite).select("vec_id", whole.alias("vector"))
    return top_k.top_k_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), 2048, keep_ids=False)


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    phrases = collocations.count_phrases(read_table(spark, folder, "documents"), least=30)
    return collocations.score_phrases(phrases, most=2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
