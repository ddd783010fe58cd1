"""Token groups, links and their counts equal those of a plain walk over both sequences."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from riverbed.llm import alignment
from riverbed.llm.bpe import _byte_of_char


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b


def _plain_groups(text, a, b):
    chars, data = _byte_of_char(), b" " + text.encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    pieces = (
        [bytes(chars[c] for c in a.id_to_token(i)) for i in ids[0]],
        [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
    )
    if not text or any(b"".join(p) != data for p in pieces):
        return []
    ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in pieces]
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids[side], ends[side], strict=True) if last < e <= cut] for side in (0, 1)))
        last = cut
    return groups


def plain_alignment(texts, a, b):
    every = [_plain_groups(t or "", a, b) for t in texts]
    links = [[(x, y) for g in groups for x in g[0] for y in g[1]] for groups in every]
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for groups, found in zip(every, links, strict=True):
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        n_a, n_b = (sum(len(g[side]) for g in groups) for side in (0, 1))
        yield n_a, n_b, len(groups), len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), written


def _odd_texts():
    rng = random.Random(5)
    every = "".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(150))
    words = " ".join(rng.choice(["the", "Untersuchung", "naïve", "x1", "don't", "  ", "\n\n", "12345"]) for _ in range(300))
    return [None, "", " ", "same text", "same text", "a <|endoftext|> b </s>", "one▁two", "a b", "🙂🙂 中文字", "a" * 700, "=-" * 90, every, words, "\x00", "tab\tend "]


@pytest.mark.parametrize("stretch,wide,block", [(512, 4096, 1 << 22), (3, 1, 200)])
def test_equals_a_plain_walk(frame, tokenizers, monkeypatch, stretch, wide, block):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    monkeypatch.setattr(alignment, "WIDE_GROUP", wide)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    texts = _odd_texts()
    rows = alignment.align_tokens(frame([(5 if i % 3 else None, t) for i, t in enumerate(texts)])).collect()  # repeated and missing ids
    got = sorted((r.doc_id or 0, *tuple(r)[1:]) for r in rows)
    assert got == sorted((5 if i % 3 else 0, *row) for i, row in enumerate(plain_alignment(texts, *tokenizers)))


def test_an_empty_table_gives_no_rows(frame):
    assert alignment.align_tokens(frame([])).count() == 0


def test_repeated_words_are_encoded_once(tokenizers, monkeypatch):
    """Made-up texts that repeat few words, among them some that only whole texts spell."""
    definitions = alignment.read_definition(), tokenizers[1].serialized_model_proto()
    a, b = alignment._byte_level(definitions[0]), alignment._sentence_pieces(definitions[1])
    encoded = []
    counted = a._replace(encode=lambda texts: encoded.extend(texts) or a.encode(texts))
    monkeypatch.setattr(alignment, "RUN_WORDS", 2)
    words = alignment._Words(counted, b)
    for texts in (["red green blue " * 50 + "end", " red  green", "blue\n red one▁two"], ["green " * 80, "blue red"], ["", "red\tgreen "]):
        groups, sizes = words.align(texts)
        plain = [_plain_groups(t, *tokenizers) for t in texts]
        assert sizes.tolist() == [[sum(len(g[side]) for g in found) for side in (0, 1)] for found in plain]
        assert groups.texts(len(texts)).to_pylist() == [";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in found) for found in plain]
    assert sum(map(len, encoded)) < 120
