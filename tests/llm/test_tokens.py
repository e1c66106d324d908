"""Word-wise encoding against the tokenizer itself."""

import itertools
import os
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sommelier.llm.textbytes import pieces
from sommelier.llm.tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(encode, texts):
    return [ids.tolist() for _, _, data, bounds in pieces(pa.array(texts, pa.string())) for ids in encode.rows(data, bounds)]


def test_ids_are_those_of_the_tokenizer():
    texts = ["Word, word. WORD?! wörd ÀÉ; it's", "İstanbul K ß ẞ ÷a ×b", None, "", " \n", " ", "x" * 5000, "a.b a1 ... Ünï", "last"]
    exact, encode = Tokenizer.from_file(PATH), WordEncoder(PATH)
    want = [exact.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert _ids(encode, texts) == _ids(encode, texts) == want
    assert [_ids(WordEncoder(PATH), [text])[0] for text in texts[-4:]] == want[-4:]


def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    words = ["".join(w) for w in itertools.islice(itertools.product(string.ascii_lowercase, repeat=4), 350_000)]
    texts = [" ".join(part) for part in np.array_split(words, 100)]
    encode = WordEncoder(PATH)
    first = _ids(encode, texts)
    monkeypatch.setattr(encode, "_learn", None)
    assert _ids(encode, texts) == first
