"""Corpus jobs: each applies one operator to a full table in ``data_dir`` and returns row-level results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from meterlake.llm.extraction.main_text import extract_main_text
from meterlake.llm.line_dedup import remove_similar_lines
from meterlake.llm.mixing import MixRecipe, cyclic_weights, plan_mix
from meterlake.llm.near_dedup import find_near_duplicates, word_similarity
from meterlake.llm.packing import pack_documents
from meterlake.llm.search import quantize_embeddings, find_top_inner_products
from meterlake.llm.sharding import assign_balanced_shards, link_equal_texts
from meterlake.llm.substring_dedup import remove_repeated_passages
from meterlake.llm.support.documents import document_key, text_or_empty
from meterlake.llm.toxicity.scoring import ToxicityModel, fit_toxicity, score_toxicity
from meterlake.sources.tables import table_path

TRAINING_MIX = MixRecipe(cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, and list each piece with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_path or default_tokenizer_path(), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return find_top_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign documents to shards balanced by row count, keeping identical texts in the same shard."""
    documents = read_corpus_table(spark, data_dir, "documents")
    assignments = assign_balanced_shards(
        documents, link_equal_texts(documents), shards
    ).withColumnRenamed("doc_id", "placed")
    text_bytes = text_or_empty().cast("binary")
    manifest = documents.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = manifest.join(
        assignments, F.col("doc_id").eqNullSafe(F.col("placed"))
    ).drop("placed")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and return each document's remaining text."""
    return remove_similar_lines(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove all repeated passages, and report each document's word counts and a hash of its remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic spans."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_toxicity_model(spark, data_dir),
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark the one to keep in each group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    checksum = F.sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    checksums = documents.select(
        document_key().alias("document"), checksum
    ).dropDuplicates(["document"])
    return find_exact_duplicates(documents).join(checksums, "document").drop("document")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to ``TRAINING_MIX``, and report the number of words sampled from each document."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, and mark each cluster's smallest id as kept."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), word_similarity(threshold)
    ).drop("document")
