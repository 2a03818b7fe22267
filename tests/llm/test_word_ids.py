import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm.bpe import Bpe, read_tokenizer
from gaugeflow.llm.token_files import LibraryEncoder

#: Made up for the tests: signs around words, letters that compose with a mark, special tokens in other cases.
TEXTS = ["", " ", "end.", "end... it's, (so) 'tis!' a.b. a&'s", "T̈ J̌ H̱ É.", "<|ENDOFTEXT|> so<|endoftext|>So <|endoftext|>", "x y　z\x1c\x85 .", "don't'. 12.5% -- a--", "<|startoftext|>", "ΑΣ. Σ"]


@pytest.mark.parametrize("encoder", [Bpe, LibraryEncoder])
def test_same_ids_as_one_text_at_a_time_by_the_library(tokenizer_file, encoder, monkeypatch):
    library, rng = Tokenizer.from_file(tokenizer_file), random.Random(3)
    library.no_truncation(), library.no_padding()
    signs = "abstmABDST''  \n.,!-&́̈É字½"
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(2000)] + [" ".join(TEXTS * 20)]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for together in (50, 2_000_000):
        monkeypatch.setattr(encoder, "together", together)
        found = encoder(read_tokenizer(tokenizer_file)).encode_all(t.encode() for t in texts)
        for text, ids, right in zip(texts, found, expected, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == right, repr(text)


def test_words_of_letters_skip_the_steps_that_leave_them_alone(tokenizer_file, monkeypatch):
    encoder, whole = LibraryEncoder(read_tokenizer(tokenizer_file)), []
    ids = encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda text: whole.append(text) or ids(text))
    text = "The rain IN Spain, it's été 42 zzyzx"
    right = encoder.library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(encoder.encode_all([text.encode()])), "<u4").tolist() == right
    assert sorted(" ".join(whole).split()) == sorted([",", "it's", "été", "42"])


def test_memory_does_not_grow_with_the_number_of_different_words(tokenizer_file):
    encoder, rng = Bpe(read_tokenizer(tokenizer_file)), random.Random(4)
    encoder.merge = lambda piece: [1] * 5  # only what is remembered counts here
    texts = (" ".join("".join(rng.choices("abcdefghij", k=12)) for _ in range(10_000)).encode() for _ in range(40))
    tracemalloc.start()
    for _ in encoder.encode_all(texts):
        pass
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50_000_000
