"""Token encoding and decoding against the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from hoopla.llm import bpe
from hoopla.llm.queries import word_vocabulary
from tests.llm.samples import ODD_TEXTS, frame, sentence


def test_tokens_and_text_equal_the_library(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "It's IT'S we'll ’s 12½ x²", "ΑΣ İstanbul ǅ é é", "aaaaaaa aaaa", "<|endoftext|>a<|startoftext|>b <|x|>",
             *(sentence(rng, 40) for _ in range(20))]
    path = word_vocabulary()
    library = Tokenizer.from_file(path)
    rows = bpe.decode_tokens(bpe.encode_texts(frame(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_encoder_forgets_words_without_changing_tokens():
    rng = random.Random(6)
    texts = [sentence(rng, 30) for _ in range(30)]
    vocabulary = bpe.Vocabulary.load(word_vocabulary())
    small, large = bpe.Encoder(vocabulary, known_words=50), bpe.Encoder(vocabulary)
    for text in texts:
        assert small.encode([text])[0].tolist() == large.encode([text])[0].tolist()


def test_every_character_is_cut_and_lower_cased_like_the_library():
    library, encoder = Tokenizer.from_file(word_vocabulary()), bpe.Encoder(bpe.Vocabulary.load(word_vocabulary()))
    points = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and not 0xE0200 <= c]
    texts = [" ".join(f"a{c}b {c}!" for c in points[low : low + 2000]) for low in range(0, len(points), 2000)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode([text])[0].tolist() == found.ids
