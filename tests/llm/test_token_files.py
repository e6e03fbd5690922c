"""Token files against the tokenizer itself; all texts are made up for these tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kedai.llm import token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), min_size=1, max_size=400), st.integers(0, 100))
@settings(deadline=None)
def test_blocks_round_trip(ids, fitting):
    data = token_files.pack_block(np.array(ids, np.int64), fitting)
    assert token_files.unpack_block(data, len(ids)).tolist() == ids


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.tile(np.arange(16), 128)
    plain = len(token_files.pack_block(ids))
    ids[7] = 4_000_000_000
    assert len(token_files.pack_block(ids)) == plain + 8


def test_ranges_of_a_file_are_read_alone():
    ids = np.random.default_rng(1).integers(0, 50_000, 3 * token_files.BLOCK + 5)
    sizes = [1, token_files.BLOCK, 0, len(ids) - token_files.BLOCK - 1]
    file = token_files.TokenFile(token_files.pack_file(2, 3, [5, None, 6, 7], sizes, ids) + b"\n")
    assert (file.part, file.number, file.doc_ids.to_pylist()) == (2, 3, [5, None, 6, 7])
    for i, j in [(0, 1), (2047, 2049), (4096, 4096), (10, len(ids))]:
        assert file.ids(i, j).tolist() == ids[i:j].tolist()
    assert [len(x) for x in file.documents()] == sizes
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(80))


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
def test_files_hold_what_the_tokenizer_says(spark, tmp_path, monkeypatch):
    texts = ["Hello, world!\n\nIt's 2,024 — déjà-vu", None, "", " \t", "a" * 3000, "é ́x <|endoftext|> x", "Hello, world!", "wörter " * 5000, "same", "same"]
    rows = [(None if i == 6 else 50 - min(i, 8), t, "x") for i, t in enumerate(texts)]
    monkeypatch.setattr(token_files, "FILE_IDS", 2000)
    folder = f"file://{tmp_path}/ids"
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string, ids string"), PATH, folder)
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted(((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    key = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(map(tuple, token_files.read(spark, folder).collect()), key=key) == want
    found = sorted(token_files.digests(spark, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in found] == [(i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in want]
    assert [r.start for r in found] == np.cumsum([0, *(len(x) for _, x in want)])[:-1].tolist()


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
def test_no_documents_give_no_rows(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), PATH, f"file://{tmp_path}/ids")
    assert token_files.digests(spark, f"file://{tmp_path}/ids").isEmpty()


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
def test_words_seen_before_are_not_encoded_again(monkeypatch):
    encoder = token_files.Encoder(Tokenizer.from_file(PATH).to_str())
    learnt, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda pieces: (learnt.extend(pieces.to_pylist()), learn(pieces)))
    first = encoder.encode(pa.array(["good day", None, "good night"]))
    again = encoder.encode(pa.array(["night", "new day"]))
    assert sorted(learnt) == ["", "day", "good", "new", "night"]
    for texts, (ids, bounds) in ((["good day", "", "good night"], first), (["night", "new day"], again)):
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:])] == want
    monkeypatch.setattr(token_files, "KNOWN", 3)
    assert encoder.encode(pa.array(["day"]))[0].tolist() == want[1][-1:] and len(encoder.pieces) == 1
