"""The corpus operators applied to a folder of tables, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm import collocations, decontamination, html_text, ngram_join, packing, secret_scan, source_mix, substring_dedup, token_files, toxicity, vector_dedup


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    path = token_files.scratch_path(spark)
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(), end_id=0)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and whether it is contaminated."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return decontamination.contamination_digest(found)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file()))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document and the number of documents it is linked with."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of earlier documents are removed, as a digest."""
    cut = substring_dedup.without_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, linked group and verdict of each embedding at a cosine similarity of 0.95."""
    return vector_dedup.linked_vectors(_table(spark, folder, "embeddings"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by the checksum of their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document from a network trained on the labels that aren't held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    network = toxicity.train_on(documents, _table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.toxicity(documents, network)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    return html_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents: where it starts, how long it is and how sure the forest is."""
    documents = _table(spark, folder, "documents")
    found = secret_scan.secrets(documents, secret_scan.train_on(documents))
    # the outer form keeps the planner from computing the secrets twice, once to skip empty lists
    each = found.select("doc_id", F.explode_outer("secrets").alias("s")).where("s is not null")
    return each.select("doc_id", "s.start", "s.length", "s.score", F.sha2("s.secret", 256).alias("secret_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return source_mix.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together the most, of those found 100 times or more."""
    return collocations.collocations(_table(spark, folder, "documents"))
