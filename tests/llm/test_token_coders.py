"""Both token coders against the tokenizers library, on texts made up to be awkward."""

from __future__ import annotations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratecast.llm.bpe import automaton_coder
from ratecast.llm.tokens import encode_texts, library_coder, read_tokenizer

TEXTS = [
    None, "", " \n ", "plain words", "DON'T 'Tis we'll", "a" * 3000, "\x00 \x1c\x1d a\x1cb \x7f",
    "<|endoftext|>", "a<|endoftext|>B <|ENDOFTEXT|> <|startoftext|>", "a b c　 x\x85y",
    "é ́alone x̸= Å", "ΑΣ ΑΣ. ς İ ı", "ⅷ½ ٣٤ 12a", "漢字かな text混在 가나다", "👨‍👩‍👧 ok ﻿hello", "plain words",
]


@pytest.mark.parametrize("coder", [library_coder, lambda file: automaton_coder(file)[0]], ids=["library", "automaton"])
def test_ids_equal_those_of_whole_texts(coder):
    file = read_tokenizer()
    whole = Tokenizer.from_str(file)
    ids, bounds = encode_texts(pa.array(TEXTS, pa.string()), coder(file))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    ids, bounds = encode_texts(pa.array([None, " "], pa.string()), coder(file))
    assert not len(ids) and bounds.tolist() == [0, 0, 0]
