"""Token alignment against a plain version that compares every pair of tokens."""

import collections
import hashlib
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from payrecon.llm.common import tokenizer_file
from payrecon.llm.token_alignment import align_texts, link_counts

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def tokens(text, a, b):
    """(id, first byte, end) of every token of both tokenizers, or None if bytes are lost."""
    if not text:
        return None
    own = {c: i for i, c in enumerate(sorted(set(map(chr, range(0x21, 0x7F))) | set(map(chr, range(0xA1, 0xAD))) | set(map(chr, range(0xAE, 0x100)))))}
    printed = {c: ord(c) for c in own}
    rest = [i for i in range(256) if chr(i) not in printed]
    letters = printed | {chr(256 + n): i for n, i in enumerate(rest)}
    encoded = a.encode(" " + text, add_special_tokens=False)
    first = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    pieces = b.encode(text)
    second = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in pieces]
    out = []
    for side in (first, second):
        if b"".join(t for _, t in side) != (" " + text).encode():
            return None
        at, placed = 0, []
        for i, t in side:
            placed.append((i, at, at + len(t)))
            at += len(t)
        out.append(placed)
    return out


def plain(texts):
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    found, counts = [], collections.Counter()
    for text in texts:
        both = tokens(text, a, b)
        links = [(i, j) for i, s, e in both[0] for j, s2, e2 in both[1] if s < e2 and s2 < e] if both else []
        counts.update(set(links))
        found.append((both, links))
    best = collections.Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    rows = []
    for both, links in found:
        if both is None:
            rows.append((0, 0, 0, 0, "", 0, 0))
            continue
        ends = sorted({e for *_, e in both[0]} & {e for *_, e in both[1]})
        groups = [[",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in both]
                  for start, end in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()
        rows.append((len(both[0]), len(both[1]), len(ends), len(links), digest,
                     sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links)))
    return rows


def odd_texts(n=150):
    rng = random.Random(3)
    parts = ["the ", "token", "ization", " ", "  ", "\n", "\t", "é", "ñandú ", "\U0001f600", "\U0001f9ff", "▁", "漢字", "กำ",
             "<s>", "<|endoftext|>", "<0x41>", "é", " ", "123,45 ", "ﬁ", "\x00", "‍", "don't "]
    texts = [None, "", " ", "a", "the the", "the the", "\U0001f9ff", "word " * 3000]
    return texts + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(n)]


@pytest.mark.parametrize("block_chars", [1, 10_000_000])
def test_links_and_counts_match_a_plain_version(spark, block_chars, monkeypatch):
    texts = odd_texts()
    texts[7] = "word " * 100
    rows = [(None if i == 3 else i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = {r.doc_id: tuple(r[c] for c in columns) for r in link_counts(df, A, B, block_chars=block_chars).collect()}
    assert found == {i: row for (i, *_), row in zip(rows, plain(texts))}


def test_groups_hold_all_bytes_of_a_text(spark):
    df = spark.createDataFrame([(1, "déjà vu \U0001f9ff"), (2, None), (3, "x" * 100_000)], "doc_id int, text string")
    found = {r.doc_id: r for r in align_texts(df, A, B).collect()}
    assert found[1].a_ends[-1] == found[1].b_ends[-1] == len(" déjà vu \U0001f9ff".encode())
    assert found[2].a_ids == [] and found[2].groups == ""
    a_ids = [int(i) for group in found[1].groups.split(";") for i in group.split("|")[0].split(",")]
    assert a_ids == found[1].a_ids
    assert found[3].a_ends[-1] == 100_001


def test_no_texts(spark):
    assert link_counts(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0
