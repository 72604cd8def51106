"""Mixing, packing, token files and word pieces on small tables and odd rows."""

import os
import random
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.mixing import draw_copies, mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.piece_counts import WORD_END, WORDS, PieceAutomaton, count_pieces, read_pieces
from tallyhouse.llm.token_codes import decode_levels, encode_levels, read_token, read_tokens, token_at, \
    write_token_files
from tallyhouse.llm.tokens import WordCachingEncoder, tokenizer_path

ODD = ["", " ", None, "a", "word " * 3000, "x" * 5000, "tab\tand  two spaces \n\n new line\x1cend ",
       "it's 12,345.67 — naïve Ünïcode 你好 👩‍🚀", "<|endoftext|> is text", "Ends with spaces   "]
ROWS = [(n, text, "ab"[n % 2]) for n, text in enumerate(ODD)] + [(3, "a", "b"), (None, "no id", None)]


def direct_ids(name, text, end):
    found = Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_gives_the_ids_of_whole_texts(name):
    encoder = WordCachingEncoder(tokenizer_path(name))
    texts = [t or "" for t in ODD]
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode_each(texts)):
            assert ids == direct_ids(name, text, 0)[:-1].tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_to_the_merges_without_general_splitting(name):
    encoder = WordCachingEncoder(tokenizer_path(name))
    characters = [chr(code) for code in range(256)]
    words = [f" {before}{a}{b}{after}" for a in characters for b in characters for before, after in [("", ""), ("É1", "s.\n")]]
    expected, general = encoder.ids(words), encoder.ids
    left = []
    encoder.ids = lambda some: left.extend(some) or general(some)
    assert encoder.word_ids(words) == expected
    assert encoder.word_ids([" plain", " Élan,", " 12.5\nA"]) and not {" plain", " Élan,", " 12.5\nA"} & set(left)


def test_targets_are_shared_by_weight_up_to_three_times_a_source(documents):
    rng = random.Random(3)
    rows = [(n, "w " * rng.randint(1, 60), s) for n, s in enumerate("a" * 20 + "b" * 200 + "c" * 200)]
    drawn = draw_copies(documents(rows)).selectExpr("row.source", "size", "source_size", "target", "copies").toPandas()
    by = drawn.groupby("source").first()
    total = drawn["size"].sum()
    assert by.target["a"] == pytest.approx(3 * by.source_size["a"])
    assert by.target["b"] == pytest.approx(2 * by.target["c"]) and by.target.sum() == pytest.approx(total)
    taken = (drawn["size"] * drawn["copies"]).groupby(drawn["source"]).sum()
    assert ((taken - by.target).abs() <= 0.02 * by.target).all()
    assert drawn["copies"].between(0, 3).all()


def test_mixing_odd_rows_and_reruns(documents, spark):
    table = documents(ROWS)
    first, again = (sorted(map(str, mix_sources(table).collect())) for _ in range(2))
    assert first == again and mix_sources(table).columns == table.columns
    assert mix_sources(table.limit(0)).count() == 0
    assert {r.doc_id for r in mix_sources(table).where("trim(text) = '' OR text IS NULL").collect()} == {0, 1, 2}


def test_packing_keeps_every_id_once_and_pads_nothing(documents):
    pieces = pack_documents(documents(ROWS), tokenizer_path("byte_bpe_50k.json"), end_id=1, length=64,
                            open_windows=3).toPandas()
    found = sorted(b"".join(d.sort_values("start").ids) for _, d in pieces.groupby("document"))
    assert found == sorted(direct_ids("byte_bpe_50k.json", t, 1).tobytes() for _, t, _ in ROWS)
    assert pieces[pieces.doc_id.isna()].shape[0] >= 1
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = sequence.ids.map(len).to_numpy() // 4
        assert list(sequence.offset) == list(np.cumsum(lengths) - lengths)
        assert lengths.sum() <= 64 and lengths.sum() & (lengths.sum() - 1) == 0
    assert pack_documents(documents([]), tokenizer_path("byte_bpe_50k.json"), 1).count() == 0


def test_code_levels_give_back_ids_in_bulk_and_one_by_one():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0, "u4"), np.array([255, 256, 2**32 - 1], "u4"),
                rng.integers(0, 2 ** rng.integers(1, 32, 3000), dtype="u4")):
        levels = encode_levels(ids)
        assert (decode_levels(levels) == ids).all()
        assert [token_at(levels, i) for i in range(len(ids))] == list(ids)


def test_token_files_hold_all_texts_in_order(documents, spark, scratch):
    path, vocabulary = f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json")
    write_token_files(documents(ROWS), path, vocabulary, end_id=2)
    rows = read_tokens(spark, path).toPandas().sort_values("start")
    assert rows.doc_id.isna().tolist() == [True] + [False] * (len(ROWS) - 1)
    assert rows.doc_id.dropna().is_monotonic_increasing
    whole = np.frombuffer(b"".join(rows.ids), "<u4")
    expected = [direct_ids("word_bpe_49k.json", t, 2) for _, t, _ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert zlib.crc32(whole.tobytes()) == zlib.crc32(b"".join(x.tobytes() for x in expected))
    for position in (0, 700, len(whole) - 1):
        assert read_token(spark, path, position) == whole[position]
    with pytest.raises(IndexError):
        read_token(spark, path, len(whole))


def greedy(pieces, word, longest=200):
    symbols, count = (*word, WORD_END), 0
    while symbols:
        size = next((n for n in range(min(len(symbols), longest), 0, -1) if symbols[:n] in pieces), 0)
        if not size:
            return 1
        symbols, count = symbols[size:], count + 1
    return count


def test_automaton_counts_like_greedy_matching():
    rng = random.Random(7)
    for _ in range(200):
        pieces = {tuple(rng.choice(b"ab") for _ in range(rng.randint(1, 5))) + (WORD_END,) * rng.randint(0, 1)
                  for _ in range(8)} | {(WORD_END,)}
        automaton = PieceAutomaton(sorted(pieces))
        for _ in range(20):
            word = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 12)))
            assert automaton.count(word) == greedy(pieces, word)


def test_piece_counts_of_odd_texts(documents):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = set(read_pieces(path))
    found = count_pieces(documents(ROWS), path).collect()
    expected = []
    for doc_id, text, _ in ROWS:
        words = WORDS.findall(unicodedata.normalize("NFC", text or "").lower())
        expected.append((doc_id, len(words), sum(greedy(pieces, w.encode()) for w in words)))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert os.path.exists(path)
