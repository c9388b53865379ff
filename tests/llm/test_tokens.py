"""Token ids against the tokenizers library, on odd and on random texts, and exact round trips."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest

from ledgerlake.llm import bpe, tokenfiles
from ledgerlake.session import new_run_dir

tokenizers = pytest.importorskip("tokenizers")
SCRAPS = [" ", "  ", "\n", "\t", "a", "The", "'s", "'re", "é", "É", "é", "日本語", "٣", "²", "\x1c", "\x85",
          " ", "　", "<|endoftext|>", "<|ENDOFTEXT|>Next", "1", "23", "!", "...", "AAaa", "ing", "\x00", "😀", "ǅ", "ΑΣ", "İ",
          "​", "\r\n", "_", "|"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = lambda: "".join(rng.choice("aaabcdeinrst") for _ in range(rng.randrange(1, 25)))
    scraps = ["".join(rng.choice(SCRAPS) for _ in range(rng.randrange(14))) for _ in range(n)]
    return scraps + [" ".join(letters() for _ in range(6)) for _ in range(n)]


@pytest.mark.parametrize("name, encode", [
    ("byte_bpe_50k.json", lambda p: bpe.codec(p).encode),
    ("word_bpe_49k.json", lambda p: tokenfiles.piece_tokenizer(p).encode)])
def test_ids_equal_the_library(name, encode):
    library, ours = tokenizers.Tokenizer.from_file(path(name)), encode(path(name))
    for text in random_texts(1500):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours(text), "<u4").tolist() == expected, repr(text)


def test_decoding_gives_the_text_back(docs, texts, no_docs):
    file = path("byte_bpe_50k.json")
    back = bpe.decode_documents(bpe.encode_documents(docs, file).drop("text"), file)
    assert {r.doc_id: r.text for r in back.collect()} == texts
    assert bpe.encode_documents(no_docs, file).count() == 0


def test_any_token_is_read_without_decoding():
    rng = random.Random(1)
    for n in (0, 1, 8, 511, 512, 513, 3000):
        ids = np.array([rng.choice([0, 255, 256, 49407, 70_000, 2**31]) for _ in range(n)], "<u4")
        codes = tokenfiles.pack(ids)
        assert tokenfiles.unpack(codes).tolist() == ids.tolist()
        assert all(tokenfiles.token_at(codes, i) == ids[i] for i in range(0, n, 13))


def test_token_files_keep_document_order(spark, docs, texts, no_docs):
    file, folder = path("word_bpe_49k.json"), new_run_dir(spark, "test-tokens")
    tokenfiles.write_token_files(docs, folder, file, end_id=2)
    rows = {r.key: r for r in tokenfiles.read_token_files(spark, folder).collect()}
    library, start = tokenizers.Tokenizer.from_file(file), 0
    for key in sorted(texts):
        ids = np.array([*library.encode(texts[key], add_special_tokens=False).ids, 2], "<u4")
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    empty = new_run_dir(spark, "test-no-tokens")
    tokenfiles.write_token_files(no_docs, empty, file, end_id=2)
    assert tokenfiles.read_token_files(spark, empty).count() == 0
