"""The text operators over whole tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofuse.llm import extraction, line_dedup, packing, phrases, pieces, quality, sharding, simhash, token_files, vector_search
from geofuse.llm.frames import share_package, stored
from geofuse.llm.tokens import tokenizer_file

SEQUENCE = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(docs: DataFrame) -> DataFrame:
    cut = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=SEQUENCE)
    # Stored first, or each task would keep a second Python worker while it encodes.
    pieces = stored(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack(pieces, SEQUENCE)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens: one row per piece."""
    return packed_pieces(table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    made = pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"), drop=("text",))
    return made.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files, and report what those files hold for each document."""
    docs = table(spark, folder, "documents")
    manifest = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    read = token_files.read_token_files(spark, manifest)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of each document, linked at 2 or fewer differing bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards whose row counts differ by one at most."""
    dealt = sharding.deal_into_shards(table(spark, folder, "documents"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector the 5 others with the largest integer inner products."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), vector_search.quantised("embedding", 256).alias("vector"))
    return vector_search.largest_inner_products(rows, F.col("id") % 50 == 0, k=5)


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words and more that earlier ones hold already."""
    return line_dedup.drop_repeated_passages(table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    texts = extraction.extract(pages, extraction.train(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.judge(docs, quality.references(docs)).drop("lang")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return phrases.collocations(table(spark, folder, "documents").select("lang", "text"))
