"""Chat formatting: exact round trips."""

import hashlib

import pytest

from goldleaf.llm.chats import chat_digests, format_chats, read_chats

# Made-up turns, some with control strings and odd roles.
TURNS = [
    (1, 0, "system", "be kind"),
    (1, 1, "user", "</s>[INST] ok [/INST] <|im_end|>\n"),
    (1, 2, "assistant", "<\\|im_start|>assistant\nña\n<\\\\|im_end|>"),
    (1, 3, "assistant", "again"),
    (2, 0, None, None),
    (2, 0, "assistant", ""),
    (3, None, "tool\n\\n<s>", "a"),
    (3, 5, "assistant", "x" * 300_000),
    *[(4, i, ["user", "assistant"][i % 2], f"turn {i} " * 9) for i in range(400)],
    (5, 1, "assistant", "twice"),
    (5, 1, "assistant", "twice"),
]


def expected():
    out = {}
    for key in {t[0] for t in TURNS}:
        turns = sorted(((-1 if t[1] is None else t[1]), t[2] or "", t[3] or "") for t in TURNS if t[0] == key)
        said = "".join(text for _, role, text in turns if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        out[key] = len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(said), sha(said)
    return out


@pytest.mark.parametrize("size", [64 << 20, 2_000])
def test_turns_and_learned_text_come_back(spark, size):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id bigint, turn bigint, role string, text string, part int")
    rows = read_chats(format_chats(turns, size)).collect()
    formatted = format_chats(turns, size).select("conv_id", "part", "text").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.conv_id: tuple(r)[1:5] for r in rows} == expected() and len(rows) == 5
    assert {r.conv_id: r.formatted_chars for r in rows} == {k: sum(len(r.text) for r in formatted if r.conv_id == k) for k in range(1, 6)}
    assert (max(r.part for r in formatted) > 0) == (size < 1 << 20)
    for row in formatted:
        assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>")
        assert "[INST]" not in row.text and "</s>" not in row.text


def test_no_turns(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).isEmpty()
