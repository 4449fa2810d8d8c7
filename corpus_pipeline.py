"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the last
only filter ``docs``, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm.corpus import read_table
from tracemill.llm.exact_dedup import drop_exact_duplicates
from tracemill.llm.language import fit_trigram_model, filter_by_language
from tracemill.llm.queries import pack_with_checksums
from tracemill.llm.simhash import drop_near_duplicates
from tracemill.scratch import materialise


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages for which the corpus has labelled texts.

    Texts that are null, empty or contain no letters are dropped. A document does not need its own label or source, but
    if the corpus has no labels at all, every document is dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_trigram_model(docs), address=F.col("source"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per piece with its token ids.

    A null text is encoded as just the EOS token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
