"""Token alignment against a byte-by-byte comparison of both tokenizers' whole-text results."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sellthrough.llm.alignment import Csr, aligned_documents, product
from sellthrough.llm.tokens import Encoder

# Made up for the test: odd white space, marks, and strings that look like special tokens.
TEXTS = ["A plain line of text, and a plain line again.", "a  b\n c\n\nd ", "\n", " ", "x ", " x", "x\n", "é é ́ x", "▁ a", "a▁b",
         "don't <s> </s> <|endoftext|>x", "tab\tx \ty\r\nz\r\n", "日本語 テキスト。", "a\0b c", "😀 😀😀 x", "BELEDİYESİ BELEDİYESİ. İ.", "", None,
         "a\u00a0  b \u00a0c  \u00a0d", "\u3000 x", "a\t\tb\t c\r\n\r\n", "a | b|c ||", "x\x1c  y", "Ä. ß, Σ. ΑΣ. ́x",
         "extraordinarily uncharacteristic " * 50]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_values():
    """The byte that each character of a byte-level token stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _expected(rows):
    a_model, b_model = Tokenizer.from_file(_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    values, found, links, counts = _byte_values(), {}, {}, Counter()
    for i, text in rows:
        data = (" " + (text or "")).encode()
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(values[c] for c in a_model.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(b_model.id_to_piece(t)[3:5], 16)]) if b_model.is_byte(t) else b_model.id_to_piece(t).replace("▁", " ").encode()
                   for t in b]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            found[i], links[i] = (0, 0, 0, 0), []
            continue
        a_at, b_at = (np.repeat(np.arange(len(t)), [len(x) for x in t]).tolist() for t in (a_bytes, b_bytes))
        both = sorted(set(zip(a_at, b_at)))
        ends = sorted(set(np.cumsum([len(x) for x in a_bytes]).tolist()) & set(np.cumsum([len(x) for x in b_bytes]).tolist()))
        groups = [[sorted({t[k] for k in range(start, end)}) for t in (a_at, b_at)] for start, end in zip([0, *ends], ends)]
        written = ";".join("|".join(",".join(str(ids[k]) for k in part) for ids, part in zip((a, b), g)) for g in groups)
        links[i] = [(a[x], b[y]) for x, y in both]
        found[i] = (len(a), len(b), len(groups), len(both), hashlib.sha256(written.encode()).hexdigest())
        counts.update(set(links[i]))
    highest = {}
    for (first, _), n in counts.items():
        highest[first] = max(n, highest.get(first, 0))
    return {i: (*f[:4], sum(counts[x] == highest[x[0]] for x in links[i]), sum(counts[x] for x in links[i]), *(f[4:] or ("",)))
            for i, f in found.items()}


def test_alignment_matches_whole_texts(spark):
    rows = list(enumerate(TEXTS + TEXTS[:5]))
    table = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, n_links int")
    found = aligned_documents(table, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
           for r in found.collect()}
    assert got == _expected(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_documents(empty, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")).count() == 0


def test_sparse_product():
    rng = np.random.default_rng(2)
    a, b = rng.random((9, 14)) < 0.2, rng.random((14, 6)) < 0.3

    def sparse(m):
        return Csr(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1])

    rows, columns = product(sparse(a), sparse(b))
    assert (np.array(np.nonzero(a.astype(int) @ b)) == [rows, columns]).all()
    assert (sparse(b).transposed().columns == sparse(b.T).columns).all()


def test_remembered_pieces_change_no_ids():
    for name, keeps_spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        plain = Tokenizer.from_file(_file(name))
        plain.encode_special_tokens = True
        expected = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
        encoder = Encoder(_file(name), keeps_spaces)
        for _ in range(2):
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(TEXTS))] == expected
