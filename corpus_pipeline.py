"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the stored tables. All but the last return documents with the same
columns; every stage's result is stored before the next one reads it.

From the second stage on, a document is one row with a doc_id of its own. Of rows equal
in all columns one stays. Where different rows share a doc_id, the one whose text
sorts last keeps it; the others, and rows without one, get a number of 2**62 or more made from their columns,
so they rank behind all others where the first document is kept. Further columns may
have any names, and all columns but doc_id, text and source may be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.llm.jaccard_join import jaccard_components
from courierscope.llm.packing import pack_documents
from courierscope.llm.quality import fit_quality, quality_score
from courierscope.llm.queries import LEAST_QUALITY, tokenizer_path
from courierscope.llm.repeated_passages import remove_repeated_passages
from courierscope.llm.source_mix import mix_sources
from courierscope.sources.tables import read_table
from courierscope.workspace import checkpoint_root, new_work_dir


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give every different row a doc_id of its own; usually all rows have one already."""
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return docs
    checkpoint_root(docs.sparkSession)
    made = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("given"), made.alias("made")).dropDuplicates(["made"])
    keepers = rows.where("given is not null").groupBy("given").agg(F.max_by("made", F.struct("row.text", "made")).alias("made")).select("made", F.col("given").alias("kept"))
    named = rows.join(keepers, "made", "left").select("row", F.coalesce("kept", "made").alias("id"))
    return named.select(*(F.col("id").alias(c) if c == "doc_id" else F.col("row")[c].alias(c) for c in docs.columns)).checkpoint()


def _beside(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``found`` on doc_id, with the document's own columns together in ``row``, so that no names clash."""
    return docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(found, "doc_id", how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= LEAST_QUALITY)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: 0.8 of the five-word shingles shared."""
    docs = with_own_ids(docs)
    groups = jaccard_components(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents left without words go."""
    docs = with_own_ids(docs)
    shorter = remove_repeated_passages(docs, within=True).select("doc_id", F.col("text").alias("rest"))
    rest = _beside(docs, shorter, "left").where(F.col("rest").isNull() | F.col("rest").rlike(r"[^\x20\x09-\x0D]"))
    values = {"text": F.coalesce("rest", "row.text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.coalesce(F.length("rest").cast(docs.schema["n_chars"].dataType), "row.n_chars")
    return rest.select(*(values.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it."""
    docs = with_own_ids(docs)
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    taken = _beside(docs, copies, "inner").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path(), 2048, keep_ids=False)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
