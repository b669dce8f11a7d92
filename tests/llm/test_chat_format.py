"""Conversations read back from their formatted text."""

from monthpanel.llm.chat_format import DONE, SAYS, TURN, format_conversations, turns_of, unescape

#: Made-up turns that try to imitate the template's own markers.
ROWS = [
    (1, 1, "assistant", f"é{TURN}x{SAYS}\\{DONE}<\\|done|><\\\\|<<||"),
    (1, 0, "user", "hi"),
    (2, 0, None, None),
    (2, 1, "assistant", ""),
    (2, 1, "assistant", "日本 \n"),
    (2, 1, "assistant", "日本 \n"),
    (None, 0, "assistant", "x" * 200_000),
]


def test_round_trip(spark):
    rows = spark.createDataFrame(ROWS, "conv_id int, turn int, role string, text string").withColumnRenamed("text", "said")
    found = {r.conv_id: r for r in format_conversations(rows, text="said").collect()}
    assert set(found) == {1, 2, None}
    for key, row in found.items():
        mine = sorted((r for r in ROWS if r[0] == key), key=lambda r: (r[1], r[2] or "", r[3] or ""))
        turns = [(role or "", text or "") for _, _, role, text in mine]
        assert turns_of(row.formatted) == turns
        assert row.n_turns == len(turns)
        spans = [unescape(row.formatted[s.start : s.end]) for s in row.loss_spans]
        assert spans == [text for role, text in turns if role == "assistant"]


def test_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
