import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from erpflow.llm import pieces, token_store, words

TEXTS = ["Hello  world's\n\n  end ", "", None, "<|endoftext|> x", "é ß 漢字 𝄞 123,456 ''s", "a" * 5000, "\tcode()  {\n    return;\n}", "x \n", "  y", " \u3000z\u00a0 1", "  ", "a\n b"]


def test_planes_give_back_the_ids():
    draw = np.random.default_rng(1)
    for n in (0, 1, 7, 100, 1001):
        ids = draw.integers(0, 2**32, n, dtype=np.uint32)
        for bits in (False, True):
            assert (token_store.unpack(token_store.pack(ids, bits, block_ids=100)) == ids).all()


def test_stored_tokens_equal_the_tokenizer(spark, tmp_path):
    definition = words.read_tokenizer()
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    token_store.write_tokens(docs, str(tmp_path / "t"), definition, bits=True)
    found, start = {r.doc_id: r for r in token_store.read_tokens(spark, str(tmp_path / "t")).collect()}, 0
    for i, text in sorted((9 - i, t) for i, t in enumerate(TEXTS)):
        ids = [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i].start == start and np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_met_before_keep_their_ids(monkeypatch, name):
    """Texts are encoded alike whether their words are new, known or forgotten."""
    monkeypatch.setattr(words, "KNOWN_WORDS", 12)
    definition = words.read_tokenizer(name)
    encoder, library = words.encoder_of(definition), Tokenizer.from_str(definition)
    encoder._forget()
    texts = [*(t or "" for t in TEXTS), "\x1cq \x1f r\x85s", "\n\nworld Hello", "Hello\nworld 漢字", "Ġ Ċ \u0301 a\u0301"]
    texts += ["İstanbul ΣΑΣ ǅ", "\u1112\u1161\u11ab 한", "\u0558 \u208f", "</w> 12½ Ⅷ"]
    for group in (texts, texts[::-1], [texts[0]], [""], texts[5:]):
        assert [ids.tolist() for ids in encoder.encode(group)] == [library.encode(t, add_special_tokens=False).ids for t in group]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_one_digest_keep_their_own_ids(name):
    """Swapping the letters of this sequence does not change a polynomial digest of 64 bits."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    definition = words.read_tokenizer(name)
    encoder, library = words.encoder_of(definition), Tokenizer.from_str(definition)
    for group in ([one, two, f"{two} {one}"], [two], [one]):
        assert [ids.tolist() for ids in encoder.encode(group)] == [library.encode(t, add_special_tokens=False).ids for t in group]


def test_pieces_equal_the_library_and_point_to_their_source(spark):
    model = pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pieces.encode(docs, model).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        parts = [text.encode()[a:b] for a, b in zip(row.starts, row.ends)]
        assert b"".join(parts) == text.encode()


def test_character_map_takes_the_longest_source():
    # A trie for "a" -> "x" and "ab" -> "yz", built by hand: node 0 leads to 1 ^ "a", and so on.
    units = [0] * 512
    root, after_a, after_ab = 256, 128, 64
    units[0] = root << 10
    a = root ^ ord("a")
    units[a] = (a ^ after_a) << 10 | 1 << 8 | ord("a")
    units[after_a] = 0x80000000 | 0
    b = after_a ^ ord("b")
    units[b] = (b ^ after_ab) << 10 | 1 << 8 | ord("b")
    units[after_ab] = 0x80000000 | 2
    blob = (len(units) * 4).to_bytes(4, "little") + np.array(units, "<u4").tobytes() + b"x\0yz\0"
    found = pieces.CharacterMap(blob)
    assert found.longest(b"ac", 0) == (1, b"x") and found.longest(b"cab", 1) == (2, b"yz") and found.longest(b"b", 0) is None
