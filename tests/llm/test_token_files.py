import heapq
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.helpers import documents, prose
from tidemark.llm import huffman
from tidemark.llm.token_files import ChunkTokenizer, read_token_files, write_token_files
from tidemark.session import scratch_path

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
with open(BPE, encoding="utf-8") as file:
    CHUNKED = ChunkTokenizer(file.read())
PLAIN = Tokenizer.from_file(BPE)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([*"ab é'st\n\t\r\x1c\x85 　 .1<|>", "<|endoftext|>"]), max_size=30).map("".join))
def test_chunks_give_the_ids_of_the_whole_text(text):
    ids = np.frombuffer(CHUNKED.encode([text])[0], dtype=CHUNKED.kind).tolist()
    assert ids == PLAIN.encode(text, add_special_tokens=False).ids


def test_special_tokens_written_out_are_one_id():
    ids = np.frombuffer(CHUNKED.encode(["a <|endoftext|> b"])[0], dtype=CHUNKED.kind).tolist()
    assert ids == PLAIN.encode("a <|endoftext|> b", add_special_tokens=False).ids
    assert PLAIN.token_to_id("<|endoftext|>") in ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=700), st.integers(6, 12), st.integers(1, 70))
def test_codes_round_trip_and_are_short(ids, most, every):
    ids = np.array(ids, dtype=np.int64)
    counts = np.bincount(ids, minlength=41)
    lengths = huffman.code_lengths(counts, most)
    assert lengths.max(initial=0) <= most and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    code = huffman.Code(lengths)
    words, offsets = code.encode(ids, every)
    assert (code.decode(words, offsets, len(ids), every) == ids).all()
    if most == 12 and (counts > 0).sum() > 1:
        heap, cost = sorted(int(c) for c in counts if c), 0
        while len(heap) > 1:
            heapq.heappush(heap, both := heapq.heappop(heap) + heapq.heappop(heap))
            cost += both
        deepest = lengths.max() < most
        assert not deepest or (lengths * counts).sum() == cost


def test_files_round_trip(spark):
    texts = [prose(i, 40 + i) for i in range(40)] + [None, "", "é <|endoftext|>  x ", prose(1), prose(1), "y " * 30_000]
    ids = [*range(80, 40, -1), 3, 2, None, 50, 50, 7]
    docs = documents(spark, texts, doc_id=ids)
    folder = scratch_path(spark, "token-test")
    write_token_files(docs, folder, BPE, end_id=2, file_tokens=900)
    start = 0
    order = sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    rows = read_token_files(spark, folder).orderBy("start").collect()
    for (doc_id, text), row in zip(order, rows, strict=True):
        expected = [*PLAIN.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(expected))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(expected, dtype="<u4").tobytes())
        start += len(expected)


def test_empty_table(spark):
    folder = scratch_path(spark, "token-test")
    write_token_files(documents(spark, ["x"]).limit(0), folder, BPE, end_id=2)
    assert read_token_files(spark, folder).count() == 0
