"""Encoding, packing and archiving: equality with the tokenizers, exact round trips."""

import hashlib
import os
import random
import tracemalloc
import uuid
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrecon.llm import byte_bpe, packing, warc
from payrecon.llm.common import scratch_path

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [
    "a", "B", "'s", "'", " ", "\n", "\x1c", "\x85", "　", "23", "é", "é", "İ", "Σ", "<|endoftext|>", "!", "?",
    "😀", "中", "\x00", "²", "Ⅷ", "J̌", "word", " ",
]


def odd_texts(n=600):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]
    return [*texts, None, "", "a" * 20_000, "one two " * 5_000]


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(spark):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = list(enumerate(odd_texts()))
    table = spark.createDataFrame([*rows, (3, "repeated id"), (None, "no id")], "doc_id long, text string").repartition(3)
    found = byte_bpe.decode(byte_bpe.encode(table, path), path).collect()
    want = [(i, own.encode_ordinary(t or ""), (t or "").encode()) for i, t in [*rows, (3, "repeated id"), (None, "no id")]]
    by_id = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=by_id) == sorted(want, key=by_id)
    assert byte_bpe.encode(table.limit(0), path).count() == 0


def test_cuts_between_words_change_no_ids():
    own = byte_bpe._encoding(f"{FOLDER}/byte_bpe_50k.tiktoken")
    rng = random.Random(5)
    spaces = ["a", " ", "  ", "\n", "\r\n", "\t", "\x00", "\x85", "\xa0", "'s", " 1", "?!"]
    for text in [*("".join(rng.choices(spaces, k=rng.randint(0, 8))) for _ in range(5000)), *filter(None, odd_texts())]:
        assert [i for word in byte_bpe.cut_words(text) for i in own.encode_ordinary(word)] == own.encode_ordinary(text)


def test_the_words_of_a_block_travel_in_few_rows():
    words = [f"word{i}" for i in range(20_000)]
    rows = list(byte_bpe._buckets({word: place for place, word in enumerate(words)}))
    assert len(rows) <= byte_bpe.BUCKETS
    found = {}
    for _, places, packed in rows:
        listed = zstandard.decompress(packed).decode("latin-1").split("\xff")
        found |= zip(np.cumsum(byte_bpe._unpack(places)).tolist(), listed, strict=True)
    assert [found[place] for place in range(len(words))] == words


def test_encoding_remembers_the_words_of_one_bucket_only():
    listed = [[b"%d-%d" % (bucket, i) for i in range(5000)] for bucket in range(20)]
    columns = {"block": [0] * 20, "places": [b""] * 20, "bucket": [*range(20)]}
    batch = pa.record_batch(columns | {"words": [zstandard.compress(b"\xff".join(words)) for words in listed]})

    def peak(batches):
        tracemalloc.start()
        for _ in byte_bpe._encoded(batches, lambda word: [len(word)]):
            pass
        try:
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak([batch]) < 3 * peak([batch[:1]])


def test_placed_texts_leave_before_their_block_ends(monkeypatch):
    monkeypatch.setattr(byte_bpe, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batches = (pa.record_batch({"doc_id": [i], "text": [f"text {i}"]}) for i in range(3))
    placed = byte_bpe._blocks(batches, byte_bpe._pack)
    assert next(placed)[2].to_pylist() == [0]
    assert next(batches)["doc_id"].to_pylist() == [1]


def test_decoding_keeps_nulls_and_empty_lists(spark):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    df = spark.createDataFrame([(1, None), (2, []), (3, [64, 65]), (4, None), (5, [66])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in byte_bpe.decode(df.coalesce(1), path).collect()}
    assert found == {1: None, 2: b"", 3: b"ab", 4: None, 5: b"c"}


def test_pieces_hold_every_id_once_and_sequences_have_no_gaps(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = odd_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("x"))
    pieces = packing.pack_documents(table, path, documents_per_group=200).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in own.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


def test_words_by_ranks_have_the_tokenizers_ids():
    path = f"{FOLDER}/word_bpe_49k.json"
    words, rng = packing.WordTokenizer(path), random.Random(6)
    assert words.ranked is not None
    letters = [*map(chr, range(256)), *["a", "'", "s", " ", "LL", "word"] * 20]
    for text in ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(5000)] + [*filter(None, odd_texts())]:
        ids = [*words.tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids


def test_packing_refuses_a_tokenizer_that_keeps_case():
    with pytest.raises(ValueError, match="keeps case"):
        packing.WordTokenizer(f"{FOLDER}/byte_bpe_50k.json")


def test_records_hold_the_fields_that_the_format_requires():
    run = uuid.uuid4()
    text = warc.record(run, "2026-10-01T00:00:00Z", 7, "http://a.org", b"x", "00", 3, 1).decode()
    fields = dict(line.split(": ", 1) for line in text.split("\r\n\r\n")[0].split("\r\n")[1:])
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
    first = warc.record(run, "2026-10-01T00:00:00Z", 3, None, b"x", "00", None, 1).decode()
    assert f"WARC-Record-ID: {fields['WARC-Refers-To']}" in first


def test_first_fit_decreasing_equals_a_linear_search():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 21, rng.integers(1, 40))
        free, want = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            place = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
            free += [20] * (place == len(free))
            want[i] = (place, 20 - free[place])
            free[place] -= lengths[i]
        bins, offsets = packing.first_fit_decreasing(lengths, 20)
        assert [want[i] for i in range(len(lengths))] == list(zip(bins, offsets))


def test_archives_give_back_every_page(spark):
    big = 2**60
    long, short = "é" * 60, "x" * 99
    rows = [(big + 1, "u\r\nX: y", long), (big, "a", long), (1, "u", short), (2, None, short), (5, "b", None), (6, "c", "")]
    rows += [(i, "h", f"p{i}\r\n\r\n" * 40) for i in range(7, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {int(r.page_id): r for r in warc.archive_and_read(pages, F.col("html"), scratch_path(spark, "warc")).collect()}
    assert set(found) == {r[0] for r in rows}
    for page_id, _, html in rows:
        row, payload = found[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id == big + 1
        assert (row.record_type, row.refers_to) == (("revisit", str(big)) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    assert warc.archive_and_read(pages.limit(0), F.col("html"), scratch_path(spark, "warc")).count() == 0


def test_the_dictionary_learns_from_all_records_and_all_their_parts(spark):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghij", k=n))
    first = [f"{noise(60)} the first source's footer {noise(60)}" for _ in range(1200)]
    later = [f"{noise(60)} ANOTHER SOURCE'S FOOTER {noise(60)}" for _ in range(1200)]
    long = [noise(17_060) + " AT THE END OF LONG PAGES " + noise(60) for _ in range(200)]
    rows = [(bytearray(t.encode()),) for t in first + later]
    pages = spark.createDataFrame(rows, "payload binary")
    assert b"ANOTHER SOURCE'S FOOTER" in warc.build_dictionary(pages)
    ends = spark.createDataFrame([(bytearray(t.encode()),) for t in long], "payload binary")
    assert b"AT THE END OF LONG PAGES" in warc.build_dictionary(ends)
