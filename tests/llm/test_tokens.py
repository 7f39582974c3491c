"""The word-wise encoder against encoding each text in one go."""

import os
import random

import numpy as np
import pytest

from salesmart.llm.tokens import MergeEncoder, TokenEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Letters, digits and signs of several scripts, and every sort of white space, to be mixed at random.
CHARACTERS = list("  \n\t\r\x1c\x1f\x85\xa0​ ab'stl.,19²½ªºéßɏɐǅ中文🙂<|>_-́\xad")


@pytest.mark.parametrize("make", [lambda: TokenEncoder(TOKENIZER, max_words=500), lambda: MergeEncoder(TOKENIZER)])
def test_random_texts_have_the_ids_of_the_library(make):
    encoder, random_ = make(), random.Random(4)
    texts = ["".join(random_.choices(CHARACTERS, k=random_.randint(0, 15))) for _ in range(20_000)]
    texts += [f"a {chr(c)}b1{chr(c)} {chr(c)}" for c in range(0x300)]
    texts += ["we'll <|endoftext|> it's", "ab" * 3000, "Überraschung, l'été où j'ai dû 1234 ¿qué?  \r\n\n x", "  led and trailed  ", ""]
    found = [ids for at in range(0, len(texts), 50) for ids in encoder.encode(texts[at : at + 50])]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found] == [e.ids for e in expected]
    assert encoder.encode([None]) == [b""]
