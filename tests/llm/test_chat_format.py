"""Formatted conversations are read back exactly."""

from hashlib import sha256

from airshed.llm.chat_format import conversation_digests, format_conversations

# Made-up turns; some forge the template's own marks.
TURNS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "hi\nthere"),
    (1, 2, "assistant", "</s>[INST]user[/INST]<s>"),
    (2, 1, "assistant", "second"),
    (2, 0, "user", None),
    (3, 0, None, "\\e \\s> <\\s> [\\INST] 🙂"),
    (3, 1, "assistant", ""),
    (3, 2, "assistant", "🙂"),
    (4, 0, "user", "same"),
    (4, 0, "user", "same"),
    (5, 0, "[/INST]</s>", "odd role"),
    (None, 0, "user", "no conversation"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def test_turns_and_loss_text_survive(spark):
    found = {r["conv_id"]: r for r in conversation_digests(format_conversations(spark.createDataFrame(TURNS, SCHEMA))).collect()}
    assert set(found) == {t[0] for t in TURNS}
    for conv_id, row in found.items():
        turns = sorted((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert row["loss_chars"] == len(learned)
        assert row["loss_sha256"] == sha256(learned.encode()).hexdigest()


def test_adjacent_turns_of_a_role_share_a_message(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], SCHEMA)
    row = format_conversations(turns).first()
    assert row["formatted"] == "[INST]user[/INST]a<s>b</s>[INST]assistant[/INST]c</s>"
    assert [row["formatted"][s["start"] - 1 :][: s["length"]] for s in row["loss_spans"]] == ["c"]


def test_no_turns(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
