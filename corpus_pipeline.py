"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one and is checkpointed before the next starts.
Every stage accepts null and empty text, duplicate rows, extra columns and empty input. See the
corresponding operator in ``tallyhouse.llm`` for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import language, mixing, packing, queries, simhash, substrings
from tallyhouse.llm.staging import workspace
from tallyhouse.llm.words import get_tokenizer_path
from tallyhouse.sources.scratch import checkpoint, passing_checkpoints


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and drop documents with no letters or no likely language.

    Training uses the corpus's own labels, so a fully unlabeled corpus is returned unchanged.
    """
    model = language.train_language_model(
        docs, get_tokenizer_path(queries.PIECE_VOCABULARY)
    )
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated substrings and drop documents that contain nothing else."""
    deduplicated = substrings.remove_repeated_substrings(docs, queries.REPEAT_BYTES)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def reweight_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights at the same total word count."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    mix = mixing.mix_sources(
        docs, weights, F.array("source"), mixing.word_count("text")
    )
    return mix.documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the chunks of token IDs into training sequences."""
    texts = docs.select("doc_id", "text")
    tokenizer_path = get_tokenizer_path(queries.WORD_VOCABULARY)
    chunks = packing.pack_documents(
        texts, tokenizer_path, queries.WORD_END_ID, queries.CONTEXT_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", reweight_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            with passing_checkpoints():
                docs = scratch.checkpoint(stage(spark, docs, sf_dir))
        return checkpoint(final_stage(spark, docs, sf_dir))
