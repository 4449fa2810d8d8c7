"""Test that per-word encoding matches the reference tokenizer and ORC files preserve all token IDs in order."""

import random
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer, normalizers

from tests.comparison import assert_rows_equal
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tracemill.llm.bpe import WordEncoder
from tracemill.llm.corpus import resolve_tokenizer_path
from tracemill.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    stored_token_index,
)
from tracemill.llm.token_files import (
    index_token_files,
    read_token_files,
    write_token_files,
)


def encode_with_reference_tokenizer(tokenizer_path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def generate_fuzz_texts():
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    fragments = [
        *sorted(set("".join(texts))),
        *" " * 30,
        "'s",
        "<|endoftext|>",
        " ",
        " ",
        "᠎",
    ]
    return texts + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("memo_bytes", [1 << 20, 100])
@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, memo_bytes):
    encoder = WordEncoder(resolve_tokenizer_path(name), memo_bytes)
    texts = generate_fuzz_texts()
    for batch in (texts[:3000], texts[2000:], ["", ""]):
        assert encoder.encode(
            pa.array(batch)
        ).to_lists().to_pylist() == encode_with_reference_tokenizer(
            resolve_tokenizer_path(name), batch
        )


def test_position_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    path = str(tmp_path / "stripping.json")
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(path)
    texts = generate_fuzz_texts()[:200]
    assert WordEncoder(path).encode(
        pa.array(texts)
    ).to_lists().to_pylist() == encode_with_reference_tokenizer(path, texts)


def test_corpus_token_index_matches_reference_tokenizer(spark, corpus, given_documents):
    doc_ids, texts = zip(*sorted(given_documents))
    token_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in encode_with_reference_tokenizer(
            resolve_tokenizer_path(STORAGE_TOKENIZER), texts
        )
    ]
    lengths = [len(ids) for ids in token_arrays]
    expected = list(
        zip(doc_ids, accumulate(lengths, initial=0), lengths, map(crc32, token_arrays))
    )
    assert_rows_equal(stored_token_index(spark, corpus), expected)


def test_pyarrow_reads_edge_case_rows_in_order_at_indexed_offsets(
    splitting_spark, tmp_path
):
    path = tmp_path / "tokens"
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER)
    write_token_files(
        create_documents_df(splitting_spark, EDGE_CASE_DOCUMENTS),
        str(path),
        tokenizer_path,
        end_id=9,
    )
    files = sorted(path.glob("*.orc"))
    stored_rows = [
        (row["doc_id"], tuple(row["ids"]))
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]

    doc_ids, texts = zip(
        *((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS)
    )
    assert Counter(stored_rows) == Counter(
        zip(
            doc_ids,
            (
                (*ids, 9)
                for ids in encode_with_reference_tokenizer(tokenizer_path, texts)
            ),
        )
    )
    assert len(files) > 1 and stored_rows == sorted(
        stored_rows, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    offsets = accumulate((len(ids) for _, ids in stored_rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(stored_rows, offsets)
    ]
    assert_rows_equal(index_token_files(splitting_spark, str(path)), expected)


def test_stripes_are_read_in_parallel_and_lookups_prune_by_min_max_and_bloom_filter(
    spark, tmp_path
):
    rng = random.Random(0)
    path = str(tmp_path / "tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 17)
    documents_df = create_documents_df(
        session, [(10 * i, generate_text(rng, 20)) for i in range(20_000)]
    )
    write_token_files(
        documents_df,
        path,
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        0,
        stripe_bytes=1 << 14,
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("tokens/*.orc"))
    assert (
        orc_file.nstripes > 3
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )

    partition_counts = (
        read_token_files(session, path)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 3
        and sum(count for _, count in partition_counts) == 20_000
    )
    assert count_scanned_rows(read_token_files(spark, path, [5010])) == 1000
    assert count_scanned_rows(read_token_files(spark, path, [5011])) == 0


def test_writes_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    write_args = (
        create_documents_df(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        0,
    )
    write_token_files(*write_args)
    assert_rows_equal(index_token_files(spark, write_args[1]), [])
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*write_args)
