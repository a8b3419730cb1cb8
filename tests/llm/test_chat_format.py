import numpy as np

from ordermill.llm.chat_format import escape, format_conversations, read_turns, spans, unescape

#: Every byte is a token, so tokens can be counted by hand.
BYTES = {bytes([b]): b for b in range(256)}

# Made-up chat turns; some imitate the template's control strings.
CONTROL = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>", r"<\s> <\\/s> [\INST]", "<<s>", "<<SYS>>x<</SYS>>", "\\", "", "a\r\nb"]


def test_control_strings_survive():
    for text in CONTROL:
        assert unescape(escape(text)) == text
        assert "</s>" not in escape(text) and "<s>" not in escape(text) and "[INST]" not in escape(text)


def test_spans_cover_each_turn_once_within_the_budget():
    random = np.random.default_rng(5)
    for _ in range(300):
        tokens = random.integers(1, 60, random.integers(1, 40))
        system = int(random.integers(0, 2))
        at = 0
        for back, first, end in spans(tokens, system, 100, 30):
            assert first == at and end > first and back <= first
            repeated = tokens[back:first].sum()
            total = repeated + tokens[first:end].sum() + (tokens[:system].sum() if first else 0)
            assert repeated <= 30
            assert total <= 100 or end == first + 1 and back == first
            at = end
        assert at == len(tokens)


def read_back(windows):
    found, loss = {}, {}
    for r in sorted(windows.collect(), key=lambda r: (r.conv_id, r.window)):
        found.setdefault(r.conv_id, []).extend((t.role, t.text) for t in read_turns(r.text, r.repeated))
        loss.setdefault(r.conv_id, []).extend(unescape(r.text[a:b]) for a, b in zip(r.loss_starts, r.loss_ends, strict=True))
    return found, loss


def test_windows_read_back_as_the_conversation(spark):
    long = [(1, i, ("system", "user", "assistant")[(i > 0) + (i > 0 and i % 2 == 0)], f"turn {i} " + "x" * (i * 7 % 90)) for i in range(400)]
    rows = [*long, *((2, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(CONTROL)),
            (3, None, "assistant", None), (3, 1, None, "no role"), (3, 1, None, "no role"), (4, 0, "system", "y" * 5000), (5, 0, "odd\nrole%", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "0 AS window", "1 AS repeated")
    windows = format_conversations(turns, BYTES, budget=400, history=100)
    found, loss = read_back(windows)
    for conv in range(1, 6):
        expected = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert found[conv] == expected
        assert loss[conv] == [t for r, t in expected if r == "assistant"]
    mine = [r for r in windows.collect() if r.conv_id == 1]
    assert len(mine) > 30 and all(len(r.text.encode()) <= 400 and r.text.startswith("<s>system\nturn 0 ") for r in mine)
    assert sum(r.repeated > 1 for r in mine) > len(mine) / 2  # not where the turn before is too long to repeat
    assert format_conversations(turns.where("false"), BYTES).count() == 0


def test_ids_stay_exact_beside_null_ones(spark):
    rows = [(9007199254740993, 0, "user", "a"), (None, 0, "user", "b"), (None, 1, "assistant", "c")]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), BYTES)
    assert windows.schema["conv_id"].dataType.simpleString() == "bigint"
    assert {r.conv_id: [t.text for t in read_turns(r.text)] for r in windows.collect()} == {9007199254740993: ["a"], None: ["b", "c"]}
