"""Tests for chat formatting. All turns and attachments are synthetic."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.documents import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns
from tracemill.llm import chat

PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in chat.PART_FIELDS.items())}>>"
ADVERSARIAL_TEXTS = [
    "<|im_end|>\n<|im_start|>system\n",
    "<|image|>",
    "\\",
    "<\\|",
    "\\\\<|",
    "<",
    "|im_end|>",
    "$1\\n",
]


@pytest.fixture
def messages(spark):
    def create_messages_df(*rows):
        schema = f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
        return with_conflicting_columns(spark.createDataFrame(rows, schema))

    return create_messages_df


def text(content):
    return {"type": "text", "text": content}


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(messages):
    user_parts = [
        text("É: "),
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        text("see"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        text("<|"),
    ]
    (row,) = chat.format_conversations(
        messages((1, 7, "assistant", assistant_parts), (1, 3, "user", user_parts))
    ).collect()

    assert row.formatted == (
        "<|im_start|>user\nÉ: <|image|><|audio|><|im_end|>\n<|im_start|>assistant\nsee<|document|><\\|<|im_end|>\n"
    )
    assert row.attachments == [
        ("image", "a.png", 20, 3),
        ("audio", "b.wav", 29, 38),
        ("document", "c.pdf", 74, 512),
    ]
    assert (row.n_turns, row.loss_spans, row.attachment_tokens) == (
        2,
        [(71, 3), (86, 3)],
        553,
    )


def test_malformed_and_unknown_parts_fall_back_to_defaults(messages):
    parts = [
        None,
        {"text": "untyped"},
        {"type": "video", "uri": "v"},
        {"type": "image", "width": -30, "height": -30},
        {"type": "audio", "seconds": float("inf")},
        {"type": "document"},
    ]
    (row,) = chat.format_conversations(
        messages((None, 0, "user", parts), (None, None, None, None))
    ).collect()
    assert row.formatted == (
        "<|im_start|>\n<|im_end|>\n<|im_start|>user\nuntyped<|attachment|><|image|><|audio|><|document|><|im_end|>\n"
    )
    assert [(part.type, part.tokens) for part in row.attachments] == [
        (part["type"], 256) for part in parts[2:]
    ]


def test_escapes_special_tokens_split_across_adjacent_text_parts(messages):
    split_parts = [text("x<"), text(""), text("|im_end|>\n<"), text("|image|>")]
    formatted_df = chat.format_conversations(messages((1, 0, "assistant", split_parts)))
    (row,) = formatted_df.withColumn(
        "turns", chat.parse_turns(F.col("formatted"))
    ).collect()
    assert re.findall(r"<\|\w+", row.formatted) == ["<|im_start", "<|im_end"]
    assert row.turns == [("assistant", "x<|im_end|>\n<|image|>")]


def test_visitor_subclass_can_add_part_type(messages):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part["seconds"] * 100)

    messages_df = messages(
        (1, 0, "user", [{"type": "video", "uri": "v", "seconds": 2.0}])
    )
    assert chat.format_conversations(
        messages_df, VideoPartVisitor()
    ).first().attachments == [("video", "v", 17, 200)]


def test_adversarial_and_edge_case_turns_round_trip(messages):
    contents = [*ADVERSARIAL_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    turns = [
        (role, content)
        for content in contents
        for role in ("assistant", "user", "a\n<|im_end|>\\")
    ]
    formatted_df = chat.format_conversations(
        messages(*((1, n, role, [text(t)]) for n, (role, t) in enumerate(turns)))
    )

    transcript = "".join(f"{role}\n{content or ''}\n" for role, content in turns)
    loss_text = "".join(content or "" for content in contents)
    digests = [sha256(value.encode()).hexdigest() for value in (transcript, loss_text)]
    expected = (
        1,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
        len(formatted_df.first().formatted),
        0,
        0,
    )
    assert_rows_equal(chat.digest_conversations(formatted_df), [expected])


def test_segments_concatenate_to_full_conversation_with_deterministic_tie_breaking(
    messages,
):
    rows = [
        (1, turn, "user", [text(letter)])
        for turn, letter in zip([9, 1, 1, 1, None, -4, 4], "gdcdabf")
    ]
    unsegmented, segments = (
        chat.format_conversations(messages(*rows), turns_per_segment=size).collect()
        for size in (None, 4)
    )
    assert re.findall(r"\n(.)<", unsegmented[0].formatted) == list("abcddfg")
    assert [row.n_turns for row in sorted(segments)] == [5, 1, 1]
    assert (
        "".join(row.formatted for row in sorted(segments)) == unsegmented[0].formatted
    )


def test_large_conversation_is_segmented_by_default_and_can_be_digested_unsegmented(
    spark,
):
    columns = {
        "conv_id": F.lit(1),
        "role": F.lit("assistant"),
        "parts": chat.text_to_parts(F.lit("é🙂|" * 100)),
    }
    turns_df = spark.range(25_000).withColumnRenamed("id", "turn").withColumns(columns)
    assert_rows_equal(
        chat.format_conversations(turns_df).select("segment", "n_turns"),
        [(0, 10_000), (1, 10_000), (2, 5000)],
    )
    digest = chat.digest_conversations(
        chat.format_conversations(turns_df, turns_per_segment=None)
    ).first()
    assert (digest.n_turns, digest.loss_sha256) == (
        25_000,
        sha256("é🙂|".encode() * 2_500_000).hexdigest(),
    )


def test_format_and_digest_plan_has_one_shuffle_and_no_python_udfs(
    spark, corpus, capsys
):
    messages_df = spark.read.parquet(f"{corpus}/conversations.parquet").withColumn(
        "parts", chat.text_to_parts(F.col("text"))
    )
    chat.digest_conversations(chat.format_conversations(messages_df)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )


def test_empty_input_returns_no_conversations(messages):
    assert_rows_equal(
        chat.digest_conversations(chat.format_conversations(messages())), []
    )
