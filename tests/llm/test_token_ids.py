"""Token ids of packed documents against the tokenizers library, text by text."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trailmap.llm.packing import END_ID, pack_documents

#: Made up for the test: contractions, white space of many kinds, scripts, marks and control characters.
PARTS = [
    "they'll", "don't", "'S", "''re", " ", "  ", "\n", "\n\n ", "\t", "\r\n", " ", "　", "x", "Straße", "日本語", "é",
    "😀👩‍👩‍👧", "١٢٣", "12345", "Ⅷ", "½", "---", "!?", "\x00", "\x1c", " ", "﻿", "мир", "_", "a_b", "http://a.b/c?d=e",
]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_hold_the_ids_of_their_texts(spark, vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    special = [x.content for x in whole.get_added_tokens_decoder().values()]
    draw = random.Random(3)
    texts = [None, "", *PARTS, *(f"a {x} b{x}" for x in special)]
    texts += ["".join(draw.choices(PARTS, k=draw.randint(2, 60))) for _ in range(300)]
    texts += [" ".join(draw.choices(PARTS, k=3000)), "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    pieces, places = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, vocabulary, capacity=256).collect():
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        at = 0
        for n, row in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (n, at), text
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes()), text
            at += row.length
        assert at == len(ids), text
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
