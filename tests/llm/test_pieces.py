import random

from tidemark.llm import jobs
from tidemark.llm.pieces import PieceAutomaton, byte_vocabulary, count_pieces

BYTES = {bytes([b]) for b in range(256)}


def greedy(text, vocabulary):
    count = at = 0
    while at < len(text):
        at += next(n for n in range(len(text) - at, 0, -1) if text[at:at + n] in vocabulary)
        count += 1
    return count


def test_automaton_matches_greedy_search():
    rng = random.Random(1)
    for _ in range(30):
        vocabulary = BYTES | {bytes(rng.choices(b"ab ", k=rng.randint(2, 7))) for _ in range(rng.randint(0, 25))}
        automaton = PieceAutomaton(vocabulary)
        for _ in range(40):
            text = bytes(rng.choices(b"ab c", k=rng.randint(0, 30)))
            assert automaton.count(text) == greedy(text, vocabulary)


def test_whole_table_matches_greedy_search(spark, corpus):
    vocabulary = byte_vocabulary(jobs.tokenizer_json())
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, corpus, "documents").collect()}
    for r in jobs.piece_counts(spark, corpus).collect():
        words = (texts[r["doc_id"]] or "").encode().split()
        assert r["n_words"] == len(words)
        if r["doc_id"] % 5 == 0:
            assert r["n_pieces"] == sum(greedy(b" " + w, vocabulary) for w in words)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "é"), (4, "é"), (None, "a" * 1_000_000)]
    got = [tuple(r) for r in count_pieces(documents(rows), BYTES).collect()]
    assert got == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 1, 3), (4, 1, 3), (None, 1, 1_000_001)]
    assert count_pieces(documents([]), BYTES).count() == 0
