"""Rank tables of byte-level vocabularies against the tokenizers that they come from."""

from tokenizers import Tokenizer, models, pre_tokenizers

from payrecon.llm.byte_bpe import PATTERN
from payrecon.llm.common import tokenizer_file
from payrecon.llm.merges import byte_level_letters, ranked
from payrecon.llm.token_alignment import BYTE_LEVEL


def test_ranks_give_the_tokenizers_ids_next_to_every_character():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    fast = ranked(tokenizer, None, BYTE_LEVEL, PATTERN)
    letters = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    for start in range(0, len(letters), 500):
        text = "".join(f"a{c}1 {c}{c} the\n" for c in letters[start : start + 500])
        assert fast.encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids


def small_tokenizer(merges):
    vocabulary = {letter: i for i, letter in enumerate(byte_level_letters())}
    for first, second in merges:
        vocabulary[first + second] = len(vocabulary)
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def test_no_ranks_where_ids_do_not_tell_the_merges():
    assert ranked(small_tokenizer([("a", "b"), ("ab", "c")]), None, BYTE_LEVEL, PATTERN).encode_ordinary("abc") == [257]
    # "abc" is never made here: b goes to a first, and only a and bc would make it
    assert ranked(small_tokenizer([("a", "b"), ("b", "c"), ("a", "bc")]), None, BYTE_LEVEL, PATTERN) is None
    assert ranked(small_tokenizer([("a", "b")]), {"type": "Lowercase"}, BYTE_LEVEL, PATTERN) is None
