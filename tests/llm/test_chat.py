import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from deskmetrics.llm import chat
from tests.llm.helpers import by_id

# Made-up turns; several imitate the template's own control strings.
ODD = st.lists(st.sampled_from(["\\", "<|end|>", "<|turn|>", "\n", "a", "", "user", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(ODD | st.just("assistant"), ODD), max_size=6))
def test_every_turn_reads_back(turns):
    formatted, loss = chat.render(turns)
    assert chat.read_back(formatted) == turns
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in loss] == [t for role, t in turns if role == "assistant"]


RECORDS = {
    1: ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}, "messages", [("user", "q"), ("assistant", "a")]),
    2: ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, "conversations", [("user", "q"), ("assistant", "a")]),
    3: ({"response": "a", "prompt": "q"}, "prompt", [("user", "q"), ("assistant", "a")]),
    4: ({"instruction": "do", "input": "x", "output": "a"}, "instruction", [("user", "do"), ("user", "x"), ("assistant", "a")]),
    5: ({"system": "s", "prompt": "q", "response": None}, "prompt", [("system", "s"), ("user", "q"), ("assistant", "")]),
    6: ({"messages": []}, "messages", []),
    7: ({"title": "x"}, None, None),
    8: ([1], None, None),
}


def test_layouts_are_found_by_fingerprint(spark):
    rows = [(i, json.dumps(record), "x") for i, (record, _, _) in RECORDS.items()] + [(9, None, "x"), (10, "{broken", "x")]
    found = by_id(chat.format_records(spark.createDataFrame(rows, "conv_id long, record string, layout string")), "conv_id")
    for i, (_, layout, turns) in RECORDS.items():
        assert found[i].layout == layout
        assert turns is None or chat.read_back(found[i].formatted) == turns
    assert found[7].fingerprint and found[9].formatted is None and found[10].layout is None


def test_digests_cover_turns_and_learned_text(spark):
    record = json.dumps({"prompt": "q <|end|>", "response": "\\<|turn|> ok"})
    frame = spark.createDataFrame([(1, record), (2, "{}")], "conv_id long, record string")
    rows = by_id(chat.digest_formatted(chat.format_records(frame)), "conv_id")
    assert rows[1].n_turns == 2 and rows[1].loss_chars == 12
    assert rows[1].loss_sha256 == hashlib.sha256(b"\\<|turn|> ok").hexdigest()
    assert rows[1].turns_sha256 == hashlib.sha256(b"user\nq <|end|>\nassistant\n\\<|turn|> ok\n").hexdigest()
    assert rows[2].n_turns is None
