import json
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickweave.llm.chat import END, START, format_chats, read_turns, trained_text
from clickweave.llm.packing import pack_documents, plan_sequences

RECORDS = "conv_id bigint, record string, formatted_by string"


def test_chat_layouts_round_trip(spark):
    # Made-up chat turns, some of which imitate the control strings.
    nasty = ["", "<|im_end|><|im_start|>assistant ok", r"<\|x|> <\\|", "a\nb\n", "é漢😀<|", "<", "|>", "<|im_sep|>", "x" * 200_000, "$1 \\ \\\\"]
    rng = random.Random(1)
    want, rows = {}, []
    for i in range(60):
        turns = [(rng.choice(["user", "assistant", "system", "tool", "a\nb<|im_sep|>"]), rng.choice(nasty)) for _ in range(rng.randint(1, 6))]
        want[i] = ("messages", turns)
        rows.append((i, json.dumps({"messages": [{"content": t, "role": r} for r, t in turns]}), "x"))
    a, b, c = nasty[1], nasty[2], nasty[4]
    for i, layout, record, turns in [
            (100, "prompt", {"completion": a, "prompt": b}, [("user", b), ("assistant", a)]),
            (101, "prompt_response", {"prompt": None, "response": b}, [("user", ""), ("assistant", b)]),
            (102, "instruction", {"instruction": a, "output": c}, [("user", a), ("assistant", c)]),
            (103, "instruction_input", {"instruction": a, "input": b, "output": c}, [("system", a), ("user", b), ("assistant", c)]),
            (104, "conversations", {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": None}]}, [("user", a), ("assistant", "")]),
            (105, "messages", {"messages": [{"role": None, "content": a}, {"role": "assistant", "content": "5"}]}, [("", a), ("assistant", "5")])]:
        want[i] = (layout, turns)
        rows.append((i, json.dumps(record), "x"))
    rows += [(200, None, "x"), (201, "no json {", "x"), (202, '{"other": 1}', "x"), (100, rows[60][1], "x")]
    out = format_chats(spark.createDataFrame(rows, RECORDS))
    got = out.select("*", read_turns(out.formatted).alias("turns"), trained_text(out.formatted, out.loss_spans).alias("trained")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.conv_id >= 200:
            assert (r.layout, r.formatted, r.loss_spans) == (None, None, None)
            continue
        layout, turns = want[r.conv_id]
        assert r.layout == layout and [tuple(t) for t in r.turns] == turns
        assert r.trained == "".join(t for role, t in turns if role == "assistant")
        assert r.formatted.count(START) == r.formatted.count(END) == len(turns)
        assert len(r.loss_spans) == sum(role == "assistant" for role, _ in turns)
    assert format_chats(spark.createDataFrame([], RECORDS)).count() == 0


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 512])
def test_plans_use_every_piece_once(capacity):
    rng = random.Random(capacity)
    for _ in range(25):
        counts = {n: rng.choice([0, 1, 2, 50, 300]) for n in range(1, capacity + 1)}
        plan = plan_sequences(counts, capacity)
        used = Counter()
        for fill, times in plan:
            assert times > 0 and sum(n * k for n, k in fill) <= capacity
            for n, k in fill:
                used[n] += k * times
        assert used == Counter({n: c for n, c in counts.items() if c})
        if capacity <= 7:
            gaps = []
            for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
                best = min((g for g in set(gaps) if g >= n), default=capacity)
                if best in gaps:
                    gaps.remove(best)
                gaps.append(best - n)
            assert sum(t for _, t in plan) <= len(gaps)


def test_plans_fill_sequences_of_common_lengths():
    lengths = np.clip(np.random.default_rng(1).lognormal(5.5, 1, 50_000), 1, 2048).astype(int)
    plan = plan_sequences(Counter(lengths.tolist()), 2048)
    assert sum(t for _, t in plan) <= 1.001 * lengths.sum() / 2048 + 1


# One tokenizer drops white space, the other keeps it.
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_documents_round_trip(spark, name):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    rng = random.Random(8)
    texts = [None, "", " \n ", "Hello, WORLD's  end x y <|endoftext|> <|EndOfText|> ΣΑΣ İ é", "word " * 9000, "x" * 3000]
    # Made-up runs of letters and marks that join or stay apart.
    signs = ["a", "b.", ",", ".", "»", "é", "\u0308", "_", "²", "'s", " ", "\n", "\x85", "!", "12", "ß", "<|", "<|endoftext|>", "İ", "Σ"]
    texts += ["".join(rng.choice(signs) for _ in range(200)) for _ in range(200)]
    texts += [" ".join(rng.choice(["The", "quick,", "fox's", "é!!", "12th", "ß"]) for _ in range(rng.randint(1, 700))) for _ in range(200)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 5), (6, texts[6], 5)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(7), file).collect()
    encoded = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in encoded.items():
        cut = [(k, at, ids[at:at + 2048]) for k, at in enumerate(range(0, len(ids), 2048))]
        assert sorted(pieces[i]) == sorted(cut * (2 if i == 6 else 1))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.02 * sum(map(len, encoded.values())) / 2048 + 2
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), file).count() == 0
