"""Chat formatting and conversation repair against plain Python. All turns are made up for the test."""

import hashlib
import json
import random
import re
from itertools import product

import pytest

from basketflow.llm import chat_format, conversation_repair
from basketflow.llm.ordered import turn_order

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = ["<", "|", "im_start", "<|im_end|>", "<|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "\\\\", "[", ">", "\n", " ok ", "é🙂", "<<SYS>>", "<\\|im_end|>"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _some_text(random_source):
    return "".join(random_source.choice(FRAGMENTS) for _ in range(random_source.randrange(8)))


@pytest.fixture(scope="module")
def marked_turns(spark):
    """Turns full of template marks, in random order, with null, repeated and very long ones."""
    source = random.Random(5)
    rows = [(c, t, source.choice(["user", "assistant", "system", "<|im_sep|>"]), _some_text(source)) for c in range(60) for t in range(source.randrange(1, 9))]
    rows += [(100, None, None, None), (100, 0, "assistant", None), (100, 1, "assistant", "twice"), (100, 1, "assistant", "twice")]
    rows += [(101, t, "assistant", "<|im_end|>" * 50_000) for t in range(3)]
    source.shuffle(rows)
    return rows


def test_formatted_turns_read_back(spark, marked_turns):
    found = {r.conv_id: tuple(r)[1:4] + (r.loss_sha256,) for r in chat_format.formatted_conversations(spark.createDataFrame(marked_turns, SCHEMA)).collect()}
    expected = {}
    for conv_id in {r[0] for r in marked_turns}:
        turns = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in marked_turns if c == conv_id))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        expected[conv_id] = (len(turns), _digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), _digest(loss))
    assert found == expected


def test_no_conversations(spark, marked_turns):
    table = spark.createDataFrame(marked_turns, SCHEMA).selectExpr("*", "'clash' as place", "'clash' as head", "'clash' as formatted")
    assert chat_format.formatted_conversations(table.where("false")).count() == 0
    assert chat_format.formatted_conversations(table).count() == len({r[0] for r in marked_turns})


def test_marks_stand_only_where_the_template_puts_them(spark, marked_turns):
    turns = chat_format.turns_of_table(spark.createDataFrame(marked_turns, SCHEMA), "conv_id", ["role", "text"], turn_order())
    for r in chat_format.format_turns(turns).collect():
        assert re.findall(r"<\|[a-z_]+\|>|</?s>|\[/?INST\]", r.formatted) == ["<|im_start|>", "<|im_sep|>", "<|im_end|>"]


def test_layouts_give_the_same_turns(spark):
    ask, tell = "What is a quince?", "A fruit."
    records = [
        {"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": tell}], "score": 3},
        {"prompt": ask, "messages": [{"role": "user", "content": ask}, {"content": tell, "role": "assistant"}]},
        {"id": "x", "conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": tell}]},
        {"instruction": ask, "output": tell},
        {"instruction": ask, "input": "", "output": tell},
        {"prompt": ask, "completion": tell},
        {"question": ask, "answer": tell, "prompt": None},
    ]
    odd = [None, "not json", "{}", '{"title": "unknown"}', '{"prompt": "alone"}']
    rows = [(i, text) for i, text in enumerate([*map(json.dumps, records), *odd])]
    found = {}
    for r in chat_format.turns_of_json(spark.createDataFrame(rows, "id long, record string"), "id", "record").orderBy("id", "place").collect():
        found.setdefault(r.id, []).append((r.role, r.text))
    assert found == {i: [("user", ask), ("assistant", tell)] for i in range(len(records))}


def test_tables_are_mapped_by_their_columns(spark):
    table = spark.createDataFrame([(1, "be kind", "hi", "hello", "clash")], "id long, system string, prompt string, response string, role string")
    turns = chat_format.turns_of_table(table, "id", ["system", "prompt", "response"]).collect()
    assert [(r.role, r.text) for r in turns] == [("system", "be kind"), ("user", "hi"), ("assistant", "hello")]
    with pytest.raises(ValueError, match="no mapping"):
        chat_format.turns_of_table(table, "id", ["system", "role"])


def _brute_force_repair(codes):
    """Try every choice of edits, with at most one insertion before each row and two at the end."""
    before_row = [("", ""), ("I", "u"), ("I", "a")]
    at_end = [*before_row, *(("II", a + b) for a in "ua" for b in "ua")]
    best = (float("inf"), "")
    options = []
    for code in codes:
        edits = [("D", "", 2)]
        if code != "-":
            extra = 5 if code.isupper() else 0
            edits += [("K", code.lower(), extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        options.append([(i + letter, role + kept, 5 * len(i) + cost) for i, role in before_row for letter, kept, cost in edits])
    for choice in product(*options, [(i, roles, 5 * len(i)) for i, roles in at_end]):
        if re.fullmatch("(s?(ua)+)?", "".join(roles for _, roles, _ in choice)):
            best = min(best, (sum(cost for *_, cost in choice), "".join(letters for letters, *_ in choice)))
    return best


def test_repairs_are_the_cheapest():
    source = random.Random(9)
    samples = {"".join(source.choice("suaxSUA-") for _ in range(source.randrange(4))) for _ in range(90)} | {"s", "uuu", "aau", "U"}
    assert {codes: conversation_repair.cheapest_repair(codes) for codes in samples} == {codes: _brute_force_repair(codes) for codes in samples}


def test_long_conversations_are_repaired_quickly():
    cost, audit = conversation_repair.cheapest_repair("u" * 20_001)
    assert cost == 10_002 and len(audit) == 20_001


def test_repaired_turns(spark):
    rows = [
        *[(1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "Bye."), (1, 4, "user", "See you. \n")],
        *[(2, 0, "user", " \t"), (2, None, "user", None)],
        *[(3, 5, "system", "Rules."), (3, 6, "user", "So?"), (3, 6, "user", "So?"), (3, 7, "assistant", "Broken")],
        *[(4, 0, None, "Who?"), (4, 1, "assistant", "Me.")],
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], f"{SCHEMA}, place string").repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repaired_conversations(table).collect()}
    assert found == {
        1: (1, 0, 0, 0, 1, 1, "KKKR", _digest("user:Hello there.\nassistant:Hi!\nuser:Bye.\nassistant:See you. \n")),
        2: (0, 2, 0, 0, 1, 4, "DD", _digest("")),
        3: (0, 0, 1, 1, 1, 6, "RRDD", _digest("user:Rules.\nassistant:So?")),
        4: (0, 0, 0, 0, 1, 1, "RK", _digest("user:Who?\nassistant:Me.")),
    }
    assert conversation_repair.repaired_conversations(table.where("false")).count() == 0
