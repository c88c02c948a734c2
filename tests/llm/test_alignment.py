"""Token alignment against a direct search with the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cyclelens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def _tools():
    a = Tokenizer.from_file(f"{FOLDER}/{alignment.BYTE_TOKENIZER}")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{FOLDER}/{alignment.PIECE_TOKENIZER}")


def _by_hand(texts):
    a_tool, b_tool = _tools()
    a_bytes = alignment.ByteTokens(f"{FOLDER}/{alignment.BYTE_TOKENIZER}").pieces
    groups = []
    for text in texts:
        a = [(i, a_bytes[i]) for i in a_tool.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in b_tool.encode(text or ""):
            name = b_tool.id_to_piece(i)
            b.append((i, bytes([int(name[3:-1], 16)]) if b_tool.is_byte(i) else name.replace("▁", " ").encode()))
        if not text or any(b"".join(p for _, p in side) != (" " + text).encode() for side in (a, b)):
            groups.append([])
            continue
        found, left, right, at, other = [], [], [], 0, 0
        b = iter(b)
        for number, piece in a:
            left.append(number)
            at += len(piece)
            while other < at:
                number, piece = next(b)
                right.append(number)
                other += len(piece)
            if other == at:
                found.append((left, right))
                left, right = [], []
        groups.append(found)
    links = [[(x, y) for left, right in found for x in left for y in right] for found in groups]
    counts = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (x, _), count in counts.items():
        most[x] = max(most[x], count)
    rows = []
    for found, pairs in zip(groups, links, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        rows.append((
            sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(pairs),
            sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            sha256(text.encode()).hexdigest() if found else "",
        ))
    return rows


def _texts():
    rng = random.Random(4)
    letters = "etaoin shrdlu ETAOIN'.,0123=-- \n\t" + "éßİΣ中文日本語кириллица🙂́  "
    return [
        None, "", " ", "a", "the cat sat", "the cat sat", "<|endoftext|> and <s> stay text", "a ▁ block",
        "=" * 700, " " * 300, "<0x0A>\n", "x\x00y",
        *("".join(rng.choice(letters) for _ in range(rng.randrange(1, 120))) for _ in range(120)),
    ]


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    rows = alignment.aligned_documents(docs.repartition(3)).collect()
    return [tuple(r[1:]) for r in sorted(rows)]


def test_every_count_matches_a_direct_search(spark):
    texts = _texts()
    assert _found(spark, texts) == _by_hand(texts)


def test_pairs_beyond_the_broadcast_ones_count_alike(spark, monkeypatch):
    texts = _texts()[:60]
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 40)
    assert _found(spark, texts) == _by_hand(texts)


def test_no_documents(spark):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    only = spark.createDataFrame([(None, None), (None, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted(r.n_a for r in alignment.aligned_documents(only).collect()) == [0, 2, 2]
