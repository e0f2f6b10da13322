"""Jobs over the text and vector tables below a folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    collocations, encoding, infill, leakage, licenses, neighbours, packing, quality, secrets, simhash, token_file, toxicity, unigram,
)
from starmart.llm.samples import held_out
from starmart.session import scratch_path
from starmart.sources.tables import raw_path

BYTE_BPE, BYTE_BPE_END = "byte_bpe_50k.tiktoken", 0
WORD_BPE, WORD_BPE_END, WORD_BPE_SIZE = "word_bpe_49k.json", 1, 49_408


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(root, name))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, and whether the model could learn from it."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it is good enough to keep."""
    docs = table(spark, root, "documents")
    return quality.document_quality(docs, quality.fit_quality(docs, table(spark, root, "labels")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, in hex, and the smallest id in its group of near duplicates."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 1024, one row for each piece."""
    tokens = table(spark, root, "documents").select(
        "doc_id", encoding.token_ids(F.col("text"), None, BYTE_BPE, BYTE_BPE_END).alias("ids"))
    return packing.pack(tokens).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                       "sequence_id", "offset")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to a token file, and say what the file holds of each."""
    path = scratch_path(spark, "token-file")
    token_file.write_token_file(table(spark, root, "documents"),
                                encoding.token_ids(F.col("text"), None, WORD_BPE, WORD_BPE_END), WORD_BPE_SIZE, path)
    return token_file.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has secrets, with counts and a digest of those of known shapes."""
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return secrets.scan(table(spark, root, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.as_text(known).cast("binary"), 256).alias("base_sha256"), secrets.as_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licence notices: which licence, on which line and how similar."""
    return licenses.scan(table(spark, root, "documents"))


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document in unigram pieces: how many, their digest, and the characters that decoding gives back."""
    return unigram.encode_documents(table(spark, root, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.length("decoded").cast("long").alias("decoded_chars"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form and parts, and digests of it and of the text it gives back."""
    examples = infill.fill_in_middle(table(spark, root, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(infill.restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands verbatim in the benchmark, and in which items."""
    found = leakage.with_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.aggregate("found.passages", F.lit(0).cast("long"), lambda n, p: n + p["length"])
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return collocations.collocations(table(spark, root, "documents"))
