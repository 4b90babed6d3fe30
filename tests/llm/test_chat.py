"""Windows read back to the conversations they came from. All turns are made up."""

import hashlib
import os
from collections import defaultdict

from urbangrid.llm.chat import CLOSE, conversation_digests, format_conversations
from urbangrid.llm.token_counts import read_vocabulary

SCHEMA = "conv_id long, turn long, role string, text string, start string"


def conversations():
    odd = [r"\### Assistant: </turn> ok", "", None, "####### \\h\\b </turn</turn>\n", "é漢: x", "\\"]
    rows = [(1, k, "user" if k % 2 else "assistant", text) for k, text in enumerate(odd * 3)]
    rows += [(2, 0, "system", "Answer briefly and kindly.")]
    rows += [(2, k, "assistant" if k % 2 else "user", f"turn {k} " + "word " * (k * 7 % 50))
             for k in range(1, 700)]
    rows += [(3, 0, "user", "long " * 900), (3, 1, "assistant", "longer " * 2000), (3, 2, "user", "ok")]
    rows += [(4, None, None, "no number"), (4, 5, "to: ol", "x"), (4, 5, "to: ol", "x")]
    rows += [(None, 0, "assistant", "nobody"), (5, 0, "system", "only a system turn")]
    return [(*row, "extra") for row in rows]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    windows = format_conversations(turns, ranks, budget=300, history=80).cache()
    said, learnt = defaultdict(list), defaultdict(list)
    for conv, _, role, text, _ in sorted(
            rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        said[conv].append(f"{role or ''}\n{text or ''}\n")
        if role == "assistant":
            learnt[conv].append(text or "")
    got = {row.conv_id: row for row in conversation_digests(windows).collect()}
    assert got.keys() == said.keys()
    for conv, row in got.items():
        assert row.n_turns == len(said[conv])
        assert row.turns_sha256 == digest("".join(said[conv]))
        assert row.loss_sha256 == digest("".join(learnt[conv]))
        assert row.loss_chars == len("".join(learnt[conv]))
    parts = windows.where("conv_id = 2").orderBy("window").collect()
    assert len(parts) > 20 and all(row.n_tokens <= 300 for row in parts)
    assert all(row.text.startswith("### system: Answer briefly") for row in parts)
    assert all(row.n_repeated >= 2 for row in parts[1:])
    for before, row in zip(parts, parts[1:]):
        again = row.text.split(CLOSE)[1:row.n_repeated]
        assert before.text.split(CLOSE)[-1 - len(again):-1] == again
    assert format_conversations(turns.limit(0), ranks).count() == 0
