"""Queries that run each operator on its full input table with production settings and return a compact result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import web
from tracemill.llm.corpus import (
    ascii_lower,
    read_table,
    resolve_tokenizer_path,
    text_or_empty,
)
from tracemill.llm.exact_dedup import find_exact_duplicates
from tracemill.llm.language import fit_trigram_model, identify_languages
from tracemill.llm.packing import pack_documents
from tracemill.llm.piece_sampling import sample_pieces
from tracemill.llm.scoring import score_documents
from tracemill.llm.simhash import find_near_duplicates
from tracemill.llm.token_counts import count_tokens
from tracemill.llm.token_files import index_token_files, write_token_files
from tracemill.llm.topk import quantise, top_k
from tracemill.scratch import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 0


def near_duplicate_components(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate component."""
    components_df = find_near_duplicates(read_table(spark, data_root, "documents"))
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score each document with language models trained on about 90% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, data_root, "documents"), held_out).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_pieces(
    spark: SparkSession, data_root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    return pack_with_checksums(
        read_table(spark, data_root, "documents"), tokenizer_dir
    ).drop("ids")


def pack_with_checksums(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs_df`` and return the pieces with their token ids and a CRC32 checksum of those ids."""
    pieces_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sampled_segmentations(
    spark: SparkSession, data_root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes back to the original text."""
    docs_df = read_table(spark, data_root, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    sampled_df = sample_pieces(
        docs_df, model_path, with_decoded=True, tag=F.xxhash64(text_or_empty())
    )
    is_lossless = F.xxhash64("decoded") == F.col("tag")
    return sampled_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        is_lossless.alias("lossless"),
    )


def nearest_vectors(
    spark: SparkSession, data_root: str, query_step: int = 50, k: int = 5
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_step``."""
    vectors_df = quantise(read_table(spark, data_root, "embeddings"), scale=256)
    return top_k(vectors_df.filter(F.col("vec_id") % query_step == 0), vectors_df, k)


def identified_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    Document labels are used only to train the text model. Pages provide their markup and URL as extra evidence;
    documents provide only their source, which is treated as the host.
    """
    docs_df = read_table(spark, data_root, "documents")
    pages_df = read_table(spark, data_root, "pages")
    page_inputs_df = pages_df.select(
        "page_id",
        web.extract_visible_text(F.col("html")).alias("text"),
        F.col("url").alias("address"),
        web.extract_declared_language(F.col("html")).alias("declared"),
    )
    doc_inputs_df = docs_df.select("doc_id", "text", F.col("source").alias("address"))
    inputs_df = doc_inputs_df.unionByName(page_inputs_df, allowMissingColumns=True)
    row_key = F.struct("doc_id", "page_id")
    identified_df = identify_languages(
        inputs_df,
        fit_trigram_model(docs_df),
        row_key,
        F.col("address"),
        F.col("declared"),
    )
    return identified_df.select("tag.*", "*").drop("tag")


def document_token_counts(
    spark: SparkSession,
    data_root: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and the size of its longest prefix within ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_root, "documents"),
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir),
        limit,
    )
    is_over_limit = F.col("n_tokens") > limit
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        is_over_limit.alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def exact_duplicate_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group and a SHA-256 digest of its text."""
    groups_df = find_exact_duplicates(
        read_table(spark, data_root, "documents"),
        tag=F.sha2(ascii_lower(text_or_empty()), 256),
    )
    return groups_df.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("tag").alias("text_sha256")
    )


def stored_token_index(
    spark: SparkSession,
    data_root: str,
    tokenizer_dir: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Write the documents' token ids, by default to a scratch directory, and build an index from the written files."""
    path = output_path or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_root, "documents"), path, tokenizer_path, STORAGE_END_ID
    )
    return index_token_files(spark, path)
