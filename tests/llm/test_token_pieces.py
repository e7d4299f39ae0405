"""Texts are tokenised in pieces and must get the ids that they get as a whole."""

import os
import random

import pyarrow as pa

from strata.llm import token_files


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    """Made-up texts of blanks of many kinds, letters of several scripts and a special token."""
    encode = token_files._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), 0)
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 500)
    random.seed(1)
    parts = [" ", " ", "  ", "a", "é", " ", " ", "　", "\n", "\t", "'s", "9", "!", "日", "\u0085", "ы", "\x1f", "😀", "’",
             "<|endoftext|>"]
    texts = [None, "", " ", "a" * 5000 + " b", *["".join(random.choices(parts, k=random.randrange(1, 25))) for _ in range(3000)]]
    for start in range(0, len(texts), 1000):
        own = texts[start:start + 1000]
        ids, lengths = encode(pa.array(own, pa.string()))
        at = 0
        for text, length in zip(own, lengths):
            assert ids[at:at + length].tolist() == encode.tokenizer.encode(text or "", add_special_tokens=False).ids + [0], text
            at += length
        assert at == len(ids)


def test_marks_after_letters_give_the_ids_of_whole_texts():
    """Made-up texts of letters, signs that look like letters in UTF-8, and marks."""
    encode = token_files._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), 0)
    random.seed(2)
    parts = [*"aZéÿ×÷ɏыѿ҂日»’9|", "e\u0301", *"\n.,;:!?)'\"", "'s", "'ll", " ", " ", "  ", "<|endoftext|>"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 25))) for _ in range(3000)]
    ids, lengths = encode(pa.array(texts))
    expected = [encode.tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts]
    assert lengths.tolist() == [len(own) for own in expected]
    assert ids.tolist() == [i for own in expected for i in own]


def test_a_word_is_tokenised_once_whatever_mark_follows():
    encode = token_files._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), 0)
    words = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    encode(pa.array(["start " + " ".join(word + mark for word in words for mark in ".,;:!?") + " end"]))
    assert len(encode.known) == len(words) + len(".,;:!?") + len(["start", " end"])
