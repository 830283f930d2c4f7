import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.encoding import encoder, vocabulary_path
from orderlake.llm.packing import pack, pack_documents
from orderlake.llm.token_files import IdStatistics, decode_blocks, encode_blocks, read_token_files, write_token_files
from tests.llm.corpus_rows import documents, odd_texts, sentence

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_ids_are_those_of_the_tokenizers_library(name):
    path = vocabulary_path(name)
    whole = Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'sltdß.,1aAΣ\x1c "), st.characters(exclude_categories=["Cs"]))), max_size=4))
    def same(texts):
        ids, counts = encoder(path).encode(texts)
        ends = np.cumsum(counts)
        assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == [
            whole.encode(t, add_special_tokens=False).ids for t in texts]

    same()


@pytest.mark.parametrize("name", VOCABULARIES)
def test_new_words_are_merged_together(name, monkeypatch):
    encode, calls = encoder(vocabulary_path(name)), []
    merge = encode._merges.encode_to_numpy
    monkeypatch.setattr(encode._merges, "encode_to_numpy", lambda text: calls.append(text) or merge(text), raising=False)
    words = [f"w{k:x}it's{k}" for k in range(3000)]
    ids, counts = encode.encode([" ".join(words[:2000]), "", " ".join(words[2000:])])
    whole = Tokenizer.from_file(vocabulary_path(name))
    own = [whole.encode(t, add_special_tokens=False).ids for t in (" ".join(words[:2000]), "", " ".join(words[2000:]))]
    assert ids.tolist() == sum(own, []) and counts.tolist() == list(map(len, own)) and len(calls) == 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 65535) | st.integers(0, 3), max_size=200), max_size=6))
def test_blocks_come_back_from_the_range_coder(blocks):
    blocks = sorted((np.array(b, np.uint32) for b in blocks), key=len, reverse=True)
    lengths = np.array([len(b) for b in blocks], int)
    back = decode_blocks(encode_blocks(blocks), lengths)
    assert [b.tolist() for b in back] == [b.tolist() for b in blocks]
    known = IdStatistics.of(np.concatenate([np.zeros(0, np.uint32), *blocks]))
    back = decode_blocks(encode_blocks(blocks, known), lengths, IdStatistics.unpack(known.pack()))
    assert [b.tolist() for b in back] == [b.tolist() for b in blocks]


def test_predictable_ids_take_little_room():
    block = np.tile(np.arange(500, 540, dtype=np.uint32), 100)
    assert len(encode_blocks([block])[0]) < len(block) / 4


def test_coder_beats_a_general_compressor_on_text():
    rng = random.Random(3)
    ids, _ = encoder(vocabulary_path(VOCABULARIES[0])).encode_ended([sentence(rng, 300) for _ in range(300)], 2)
    known = IdStatistics.of(ids)
    coded = encode_blocks([ids[k:k + 1024] for k in range(0, len(ids), 1024)], known)
    assert len(known.pack()) + sum(map(len, coded)) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def plain_ids(texts, name, end):
    whole = Tokenizer.from_file(vocabulary_path(name))
    return [whole.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_every_document_back(spark, scratch):
    texts = odd_texts() + [sentence(random.Random(k), 50 * k) for k in range(30)]
    write_token_files(documents(spark, texts).repartition(5), f"{scratch}/ids", vocabulary_path(VOCABULARIES[0]))
    rows = sorted(read_token_files(spark, f"{scratch}/ids").collect())
    start = 0
    for row, ids in zip(rows, plain_ids(texts, VOCABULARIES[0], 2), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table_gives_empty_token_files(spark, scratch):
    write_token_files(documents(spark, []), f"{scratch}/ids", vocabulary_path(VOCABULARIES[0]))
    assert read_token_files(spark, f"{scratch}/ids").count() == 0


def test_packed_pieces_hold_every_id_once_without_padding(spark):
    texts = odd_texts() + [sentence(random.Random(k), 20 * k) for k in range(60)]
    expected = plain_ids(texts, VOCABULARIES[1], 1)
    rows = pack_documents(documents(spark, texts).coalesce(2), vocabulary_path(VOCABULARIES[1])).collect()
    own, sequences = {}, {}
    for r in rows:
        own.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.doc_tokens == len(expected[r.doc_id]) and r.ids_crc32 == crc(np.frombuffer(r.ids, "<u4"))
    for k, ids in enumerate(expected):
        joined = []
        for start, piece in sorted(own[k]):
            assert start == len(joined)
            joined += piece
        assert joined == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048 and end.bit_count() == 1


def test_packing_balances_cost():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 900, 600)
    cost = {}
    for _, _, n, sequence, _ in pack(lengths):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 2048
    full = [cost[s] for s in range(int(lengths.sum()) // 2048)]
    assert max(full) < 1.3 * min(full)
