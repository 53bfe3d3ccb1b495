"""Predefined corpus jobs, each processing a full Parquet table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    embeddings,
    language,
    mixing,
    packing,
    search,
    simhash,
    substrings,
    token_counts,
    token_files,
)
from tallyhouse.llm.words import get_tokenizer_path
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import scratch_folder

CONTEXT_TOKENS = 4096
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=2)
REPEAT_BYTES = 400
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, selecting the given columns or all by default."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def _byte_count() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), SIMHASH_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, context overflow flag and how many characters fit."""
    tokenizer_path = get_tokenizer_path(PIECE_VOCABULARY)
    prefix_counts = F.col("prefix_tokens")
    return token_counts.with_prefix_counts(
        _read_texts(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        token_counts.total_tokens(prefix_counts).alias("n_tokens"),
        (token_counts.total_tokens(prefix_counts) > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_counts, CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files and return each document's offset and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(
        _read_texts(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.95, near-duplicate group and keep flag."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    lsh = embeddings.PStableLSH(threshold=0.95)
    return embeddings.flag_near_duplicate_vectors(vectors, lsh).drop("embedding")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for the full text of each document whose ID is a multiple of 50."""
    docs = _read_texts(spark, data_dir)
    index = search.build_index(docs, scratch_folder(spark, "index"))
    return search.search_top_k(
        index, docs.filter(F.col("doc_id") % 50 == 0), query_id="doc_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining bytes."""
    return substrings.find_repeated_substrings(
        _read_texts(spark, data_dir), REPEAT_BYTES
    ).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        (_byte_count() - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train_language_model(
        docs.filter(~is_held_out), get_tokenizer_path(PIECE_VOCABULARY)
    )
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token checksum and position in a training sequence."""
    docs = _read_texts(spark, data_dir)
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, WORD_END_ID, CONTEXT_TOKENS
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a reweighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    mix = mixing.mix_sources(doc_sizes, weights, F.array("source"), F.col("size"))
    return join_null_safe(
        mix.decisions(), F.broadcast(mix.sources), ["source"], "inner"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
