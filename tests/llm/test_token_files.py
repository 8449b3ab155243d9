import io
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tidemark.llm import jobs
from tidemark.llm.storage import stored
from tidemark.llm.token_files import TextEncoder, TokenFile, read_tokens, write_file, write_tokens


def expected(rows):
    """Encode every text in whole, in ascending order of ids."""
    tokenizer = Tokenizer.from_str(jobs.tokenizer_json())
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, jobs.END_OF_TEXT]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_whole_tables_match_whole_text_encoding(spark, corpus):
    rows = jobs.table(spark, corpus, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, jobs.token_ids(spark, corpus).collect())) == list(expected(rows))


def test_texts_cut_at_blanks_encode_alike():
    encoder, whole = TextEncoder(jobs.tokenizer_json(), 2), Tokenizer.from_str(jobs.tokenizer_json())
    texts = ["", " ", "  ", " a", "a ", "a  b", "a   b c", "a \n b", "a\n b\nc", "x\u3000 y", "it's  so's 12 3!! ?", "it's a b a",
             "<|endoftext|> a <|endoftext|>b", "\t", "é ü  ñ", "é ü ñ", "a\x1c b", "\u3000 \u3000a b", "a\x85 b \x85c", "a \0 b"]
    for got, text in zip(encoder.encode(texts), texts, strict=True):
        assert np.frombuffer(got, np.uint16).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_marks_and_gaps_encode_alike():
    parts = ["a", "the", "é", "中", "1", " ", " ", " ", " ", "\n", "\t", "\x1c", "\u3000", ".", ",!", "***", "'s", "'", "<|endoftext|>", "\u0301"]
    random = np.random.default_rng(7)
    texts = ["".join(random.choice(parts, random.integers(12))) for _ in range(3000)]
    encoder, whole = TextEncoder(jobs.tokenizer_json(), 2), Tokenizer.from_str(jobs.tokenizer_json())
    for got, text in zip(encoder.encode(texts), texts, strict=True):
        assert np.frombuffer(got, np.uint16).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_a_word_is_encoded_once_whatever_marks_follow(monkeypatch):
    encoder = TextEncoder(jobs.tokenizer_json(), 2)
    encoded, whole = [], encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: encoded.extend(texts) or whole(texts))
    for marks in ("", ",", "...", "***", "!?"):
        encoder.encode([f"a lighthouse{marks} stood", f"the lighthouse{marks}"])
    assert "".join(encoded).count("lighthouse") == 1


def test_odd_rows(spark, documents, tmp_path):
    rows = [(3, None), (-1, ""), (2, "b"), (2, "a"), (2, "a"), (None, "n"), (9, "word " * 200_000)]
    path = f"file://{tmp_path}/tokens"
    files = write_tokens(documents(rows), jobs.tokenizer_json(), jobs.END_OF_TEXT, path)
    got = sorted(map(tuple, read_tokens(files, path).collect()), key=lambda r: r[1])
    assert got == list(expected(rows))
    none = write_tokens(documents([]), jobs.tokenizer_json(), 2, f"{path}-none")
    assert read_tokens(none, f"{path}-none").count() == 0


class Counted(io.BytesIO):
    taken = 0

    def read(self, *size):
        data = super().read(*size)
        self.taken += len(data)
        return data


def test_readers_fetch_only_the_documents_they_want():
    documents = [(i, np.random.default_rng(i).integers(0, 60000, 5000).astype("<u2").tobytes()) for i in range(50)]
    out = Counted()
    assert write_file(out, iter(documents)) == (50, 500_000)
    tokens = TokenFile(out, 2)
    assert tokens.doc_ids == list(range(50))
    out.taken = 0
    assert tokens.read(17).tobytes() == documents[17][1]
    assert out.taken < 12_000
    # any zstandard reader can decompress the file as one stream
    out.seek(0)
    assert zstandard.ZstdDecompressor().stream_reader(out, read_across_frames=True).read() == b"".join(d for _, d in documents)
    damaged = bytearray(out.getvalue())
    damaged[-9 - 12 * 50 + 8] ^= 1
    with pytest.raises(ValueError):
        TokenFile(io.BytesIO(damaged), 2).read(0)


def test_written_order_is_kept(spark, documents):
    rows = [(i * 7919 % 1000, f"text {i}") for i in range(1000)]
    docs = stored(documents(rows).coalesce(1), "shuffled-texts")
    got = [r["doc_id"] for r in jobs.encoded(docs, as_written=True).orderBy("start").collect()]
    assert got == [i for i, _ in rows]
    assert [r["doc_id"] for r in jobs.encoded(docs).orderBy("start").collect()] == list(range(1000))
    # not read from files, so there is no such order
    assert jobs.encoded(documents(rows), as_written=True).count() == 1000
